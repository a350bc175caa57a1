"""tablesync: keep analytical replicas of an operational table in step, on Spark.

The package moves changed rows of a transactions table by time window into
day-partitioned replicas, with either soft-delete markers or tombstone-driven
hard deletes, and offers the audits, repairs and backfills that go with it.

Layout:

* ``schema``      declared schemas and column lists.
* ``functions``   column-level helpers: hourly windows, labels, time parsing.
* ``operators``   ``DataFrame -> DataFrame`` building blocks (filters, latest
                  row per key, merges, audit stamps, constraint checks).
* ``sources``     I/O at the edges: Parquet tables, NDJSON change files and the
                  replica store.
* ``plans``       whole jobs: syncs, backfills, reports and repairs.
* ``streaming``   Structured Streaming forms of the syncs.
"""

__all__ = ["schema"]
