"""courtline: basketball box-score and player-bio analytics on Apache Spark.

The package turns a raw stats feed (game documents, player-bio listings and
day scoreboards stored as JSON text) and a legacy flat export into typed,
season-partitioned tables, and answers career, season, team and data-quality
questions over them.  Everything is expressed with DataFrame operators so
that Catalyst plans the work and it scales with the cluster.

Layout:
  functions/  Column expressions (lenient casts, path and date parsing, JSON codecs)
  sources/    Readers and writers (raw tables, season Parquet, CSV, JSON archive)
  operators/  DataFrame-to-DataFrame transforms (parsing, ranking, aggregates)
  plans/      Jobs of (spark, root) that read the raw tables under a root folder
  streaming/  Incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
