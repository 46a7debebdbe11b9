"""tessera: curated-table jobs on Apache Spark.

Four workloads, each a set of DataFrame-in, DataFrame-out operators plus the
jobs that wire them to tables:

* census: yearly ZIP survey tables -> panel -> profiles, risk tiers, index;
* rates: insurer in-network rate documents -> fragments -> relational tables;
* billing: metered usage x list prices -> cost reports, forecasts, anomalies;
* operations logs: audit, lineage and pipeline event-log queries.

``tessera.operators`` holds the transformations, ``tessera.sources`` the
readers and table writers, ``tessera.functions`` column expressions,
``tessera.streaming`` the rate-document stream and ``tessera.plans`` the
named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
