"""fanline: fan-out, routing and multi-table ingestion on Spark.

A stream of messages, a periodic clock or a batch table is shaped into rows,
each row is routed by key to a consolidated table and to per-key tables with
their own declared schemas, and every write is a retry-safe commit.

Subpackages:

* ``sources``   - message envelopes, ticks and the project's input tables
* ``functions`` - column expressions: route keys, payload decoding, attributes
* ``operators`` - DataFrame -> DataFrame steps (rows, routing, reports)
* ``plans``     - sink specs, the destination catalog and the table warehouse
* ``streaming`` - Structured Streaming jobs built from the same steps
* ``jobs``      - runnable jobs of ``(spark, data_dir)`` over the input tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
