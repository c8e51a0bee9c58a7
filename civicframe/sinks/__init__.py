"""Typed snapshot tables and named views."""

from civicframe.sinks.tables import create_table, insert_into, read_snapshot, replace_table
from civicframe.sinks.views import publish_view

__all__ = ["create_table", "insert_into", "publish_view", "read_snapshot", "replace_table"]
