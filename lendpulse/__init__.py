"""lendpulse: lending KPI analytics and alerting on Spark DataFrames.

The package turns application, loan, payment and activity tables into
funnel, conversion and first-payment-default metrics, keeps a daily metric
history with upserts, retention and monthly archives, and grades metric
series Red, Yellow or Green from fixed bounds, control bands, seasonal
z-scores and percent change.

Layout:

* ``functions``  column expressions shared by many jobs (codes, dates,
  numbers, display text, lead-source parsing).
* ``sources``    table readers with declared schemas, file and JDBC
  sources, and sinks.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      named jobs: ``job(spark, data_dir, **params) -> DataFrame``.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
