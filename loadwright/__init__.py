"""loadwright: load delimited files into typed tables and enrich them by key, on Spark.

Subpackages: ``functions`` (column builders for splitting and typing),
``sources`` (landed lines and the schema registry), ``operators`` (joins,
co-groups, audits, profiling), ``sinks`` (tables and text folders), ``plans``
(end-to-end jobs over a folder of tables) and ``streaming`` (the same loads as
Structured Streaming jobs).
"""
