"""lakeshore: Spark DataFrame jobs for an event data lake.

The package loads landed JSON event files into a partitioned Parquet lake
(in batches or as a stream), reports on storage listings, and offers
DataFrame operators for keyed record upkeep, ordered series, intervals,
matching, allocation and tree hierarchies.

Every public function takes and returns Spark ``DataFrame`` or ``Column``
objects, so Catalyst plans the work; the few places that need Python run
inside tasks through Arrow batches.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
