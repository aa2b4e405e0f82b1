"""driftline: DataFrame operators and jobs for event streams and the tables derived from them.

The package is organised by role:

- ``sources``   read landed logs, tables and files; slice logs; select topics.
- ``functions`` column expressions shared by the jobs (JSON, time, text, geometry).
- ``operators`` DataFrame-to-DataFrame building blocks (decoding, latest-per-key,
  skew-safe sequences, as-of joins, windows, routing).
- ``sinks``     writers for archives, partitioned tables and key-value snapshots.
- ``plans``     the jobs themselves, one function ``(spark, root, ...)`` per job.
- ``streaming`` Structured Streaming forms of the jobs that keep state.
"""

__version__ = "0.1.0"
