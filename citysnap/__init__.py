"""citysnap: hourly city-status snapshots on Spark.

Landed API responses are classified, split into nine feeds, flattened into
hour-partitioned history ("bronze") tables that keep the earliest row per
business key and clock hour, and joined into four current-state ("silver")
tables.  Everything is plain DataFrame / SQL work, so Catalyst and AQE plan
it; Python runs on executors only to fetch documents from the API.
"""

from citysnap.feeds import FEEDS, Feed, feed_by_section, feed_by_table

__all__ = ["FEEDS", "Feed", "feed_by_section", "feed_by_table"]
