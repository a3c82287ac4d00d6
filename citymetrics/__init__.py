"""City air-quality and weather analytics on Spark.

The package turns landed pollution and weather payloads and raw readings into a
curated daily metrics table keyed by (city, date), keeps that table current with
set-based upserts, checks its quality, audits the runs that wrote it, and
answers reporting and analytic queries over it.  Every operation is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job and the work
scales with the cluster.

Layout:

* ``functions``  column expressions: number and date parsing, severity bands,
  exact rounded means, repeatable hashing.
* ``sources``    payload parsing, raw and curated file layers, JDBC export.
* ``operators``  cleaning, aggregation, gap filling, merging, reporting,
  analytics, audits, quality checks and the run ledger.
* ``plans``      ready-made jobs that read the stored tables from a folder and
  compose the operators; each takes ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the landing and curation jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
