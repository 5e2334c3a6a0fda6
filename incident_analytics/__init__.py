"""Incident and income analytics on Apache Spark.

The package answers questions about city crime reports, police stations,
modus operandi (MO) codes, census figures and household income, as lazy
Spark DataFrame plans:

* ``sources``    read and write the raw and ingested tables;
* ``functions``  column expressions (date parsing, tokenising, currency,
  haversine distance, labels);
* ``operators``  reusable DataFrame operators (size-checked joins, grouped
  rates, per-group top-k, exact and approximate quantiles);
* ``plans``      the analyses themselves, each as a function of DataFrames
  plus a ``run_*`` function of ``(spark, root)`` that loads the tables;
* ``streaming``  Structured Streaming versions of ingest and aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
