"""shoplens: order and page-view analytics on Spark.

Daily sales by area and province, province leaderboards, page views and
non-bounce visits (sessions with at least two views in a day) by day, hour and
minute, comparisons with earlier days, and a keyed result store with lookups,
upserts and backfills. Every job is a DataFrame plan, so the same code runs on
stored topic tables and, through Structured Streaming, on live topics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
