"""tickflow: market-trade feed analytics and word counts on Apache Spark.

The package turns raw topic records holding JSON trade messages into typed
trades, per-symbol statistics, price bars and reports, keeps a keyed
statistics table on Parquet, and counts words in large text collections.
Every job is a DataFrame / Spark SQL / Structured Streaming plan so the same
code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

__all__ = ["session", "tables"]
