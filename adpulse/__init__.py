"""adpulse: advertising analytics on Spark.

Click monitoring (blacklist, fraud bans, daily counters, minute trends), ad
serving over request tables (profiles, label targeting, CTR x price ranking,
per-user request limits) and a BM25 keyword index kept as Parquet tables.

Layout:
  functions/  Column expressions (parsing, time labels, tokenizers, scoring)
  sources/    table and stream readers, sinks
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs over a folder of input tables
  streaming/  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
