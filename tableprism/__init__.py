"""tableprism: table profiling on Spark.

Given any DataFrame, or CSV text landed in a raw zone, tableprism works out
column types and roles, counts rows and missing cells, computes summary
statistics with exact quartiles, pairwise Pearson correlations and the most
frequent values, assembles these into JSON profile reports and derives the
chart-ready tables a dashboard draws from them. It also covers file previews,
bucket inventories, function-log tails and an activity feed, in batch and in
Structured Streaming.

Everything is expressed with DataFrame operations so that Catalyst can prune
columns, push filters into scans and plan partial aggregation; no step pulls
data rows to the driver.

Packages:

* ``functions``  column expressions shared by the operators
* ``sources``    readers and writers: parquet tables, CSV text, JSON reports,
                 file listings
* ``operators``  the profiling operators over DataFrames
* ``plans``      jobs over a folder of tables, one function per query
* ``streaming``  incremental versions of the feeds and the profiling job
"""

__version__ = "0.1.0"
