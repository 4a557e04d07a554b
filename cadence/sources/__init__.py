"""Feed schemas, readers, the country lookup and table writers."""

from cadence.sources.feeds import read_feed, read_feed_partition, register_feed, scan_json_feed, table_path
from cadence.sources.lookup import load_country_lookup, read_country_csv
from cadence.sources.schemas import FEED_NAMES, FEEDS, FeedSpec

__all__ = [
    "FEEDS",
    "FEED_NAMES",
    "FeedSpec",
    "load_country_lookup",
    "read_country_csv",
    "read_feed",
    "read_feed_partition",
    "register_feed",
    "scan_json_feed",
    "table_path",
]
