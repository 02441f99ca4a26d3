"""Readers and writers: input tables, delimited feeds, keyed tables and the run store."""
