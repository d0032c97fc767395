"""playmart: a Spark-native toolkit that turns a music service's song catalog and
activity logs into analysis-ready tables.

The package is organised as
  sources    - readers for the raw catalog, logs, JSON lines and CSV exports
  functions  - column expressions (time, keys, text)
  operators  - generic DataFrame operators (dedup, ordered scans, merges, sinks, checks)
  plans      - the star schemas, lookup tables, reports and analytics built from them
  streaming  - Structured Streaming jobs over arriving log files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
