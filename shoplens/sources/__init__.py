"""Readers for the raw inputs: bus topics, collector requests, the change feed,
the warehouse sale table, and the serving tables the jobs write."""
