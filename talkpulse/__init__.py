"""talkpulse: live talk-registration popularity on Spark.

The library loads a catalog of conference talks and a stream of registration
events (both as message topics), joins them, keeps a count per talk, publishes
those counts as a keyed upsert changelog, lands the changelog as labelled
history entries and evaluates dashboard time series over that history.  Every
step is a DataFrame / Spark SQL / Structured Streaming plan, so the same code
serves batch backfills and continuous jobs.
"""

__version__ = "0.1.0"
