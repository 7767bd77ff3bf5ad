"""moodtide: sentiment tracking over short public posts, built on Spark DataFrames.

The package lands search responses and RSS/Atom feeds into a raw layer, cleans
and language-filters the text, scores it against a lexicon and keeps daily
metrics, either as re-runnable batch stages or with Structured Streaming.

Layout:
  functions/  Column-level helpers (text normalising, ids, labels, rounding)
  sources/    readers for landed payloads and stored tables, JDBC
  operators/  DataFrame-level operators (scoring, language, metrics, analytics)
  plans/      the store of layers, the stage jobs and the per-table jobs
  streaming/  Structured Streaming versions of the stages
"""

__version__ = "0.1.0"
