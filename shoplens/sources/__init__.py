"""Readers and parsers for the shop's logs."""

from shoplens.sources.access_log import parse_access_log, parse_lines, split_access_log
from shoplens.sources.behavior_feed import parse_behavior_feed, parse_feed, split_feed
from shoplens.sources.tables import read_table, read_text_log, table_path
from shoplens.sources.topics import publish_lines, subscribe, user_behavior_lines

__all__ = [
    "parse_access_log",
    "parse_lines",
    "split_access_log",
    "parse_behavior_feed",
    "parse_feed",
    "split_feed",
    "read_table",
    "read_text_log",
    "table_path",
    "publish_lines",
    "subscribe",
    "user_behavior_lines",
]
