"""tickerpulse: rank listed stocks by the sentiment of short social posts, on Spark.

The package is a set of DataFrame -> DataFrame jobs.  ``sources`` reads the raw
inputs (stock list, posts, topic records, lake snapshot, warehouse loads),
``functions`` holds column expressions (masking, tokens, the word-list scorer,
rounding), ``operators`` the reusable relational steps (eligibility, mentions,
recent posts, votes, ranks), ``scoring`` the sentiment models, ``plans`` the
end-to-end daily runs and ``streaming`` the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "scoring", "sources", "streaming"]
