"""Airplay data on Spark.

Turns radio stations' "recently played" pages into an append-only play log, and
loads that log into artist, song and play tables, with typed timestamps, stable
ids, artist backfill and de-duplication that makes a repeated load harmless.

Layout:

* ``airwaves.functions`` - column expressions: text-to-type conversions, scan-time
  formatting, name normalisation.
* ``airwaves.sources`` - station lists, fetched or saved pages, the play log, JDBC export.
* ``airwaves.operators`` - DataFrame-to-DataFrame steps: page extraction,
  id assignment, warehouse steps, airings, connected components.
* ``airwaves.plans`` - whole jobs (collect, load) and reports over the log and warehouse.
* ``airwaves.streaming`` - the same work as Structured Streaming queries.
* ``airwaves.queries`` - every named job as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
