"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` into a folder named after the batch id,
replacing that folder if the batch is replayed after a failure - so a restart
neither loses nor double-applies a batch.  The current result is read from
those folders: per key, the row of the latest batch that touched it.
"""
