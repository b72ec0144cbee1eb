"""civitas: Spark-native analytics for city incident records, route time series,
question banks, graphs and Bayesian-network scoring.

Every job is a function from DataFrames (or a table folder) to DataFrames, so
Catalyst plans the work and the cluster executes it.  Sub-packages:

* ``sources``   - table readers, CSV line parsing, report sinks, tables that grow batch by batch
* ``functions`` - column expressions (dates, flags, text cleaning, stemming, scalar subqueries)
* ``operators`` - reusable DataFrame operators (latest-version merge, rates and
  shares, per-group regression, smoothing, decomposition, graphs, inference,
  retrieval)
* ``plans``     - the end-to-end jobs over the raw tables
* ``streaming`` - restartable Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
