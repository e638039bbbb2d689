"""Predefined queries over a directory of telemetry tables.

Every query is a function of ``(spark, data_dir)``. Queries that run a full job write its output under the session's
shared checkpoint directory, then read it back and return it.
"""
