"""civicframe: Spark DataFrame jobs for cleaning property-sales registers and
exploring location-by-day epidemic panels.

Subpackages:

* ``sources``   - declared schemas and strict readers for the raw tables.
* ``functions`` - ``Column -> Column`` building blocks (text splitting, case
  rules, number parsing, identifier masks).
* ``operators`` - ``DataFrame -> DataFrame`` operators (fills, imputation,
  deduplication, exact ranks and tiles, skew-safe lookups, panel analyses,
  change-feed merges).
* ``plans``     - named jobs that read the raw tables from a folder and return
  a result DataFrame; the cleaning and exploration pipelines live here.
* ``sinks``     - snapshots, views and versioned writes.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
