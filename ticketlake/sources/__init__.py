"""Readers for the request tables, the fetched feed, landed CSV pages and the paged remote source."""

from ticketlake.sources.feed import conform_feed, conform_source_columns
from ticketlake.sources.tables import read_agencies, read_feed, read_pages, read_store, read_table

__all__ = [
    "conform_feed",
    "conform_source_columns",
    "read_agencies",
    "read_feed",
    "read_pages",
    "read_store",
    "read_table",
]
