"""Readers for the input tables and streams, and writers for results."""

from adpulse.sources.tables import read_table, table_path
