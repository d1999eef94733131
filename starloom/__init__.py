"""starloom: dimensional modelling and log analytics on Spark.

The library turns raw listening logs, song catalogs, web access logs and a
film-rental shop's normalised tables into star schemas, keyed query tables,
OLAP reports and data-quality reports.  Every job is a set of DataFrame
transformations, so Catalyst plans it and Spark runs it across the cluster.

Sub-packages:

* ``sources``   - table readers with explicit schemas, file readers and writers
* ``functions`` - column expressions (time conversion, text, log parsing)
* ``operators`` - reusable relational building blocks (keyed dedupe, dense
  keys, checks, clustered writes, bounded broadcasts, top-k)
* ``plans``     - the jobs and queries of each workload
* ``streaming`` - Structured Streaming versions of the listening-log jobs
"""

__version__ = "0.1.0"
