"""cardsieve: card-transaction fraud analytics on Apache Spark.

Cleans raw card authorisation records (reversals, multi-swipes, malformed
times), profiles them, derives model features, screens shared payment
instruments, and trains and evaluates a boosted-tree fraud classifier, all as
DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
