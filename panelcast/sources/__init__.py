"""Readers for landed vendor feeds and the stored price panel, and writers
for the result tables."""

from panelcast.sources.tables import (
    FEED_ROWS_SCHEMA,
    PRICE_PANEL_SCHEMA,
    load_price_panel,
    read_feed_rows,
    read_table,
)

__all__ = ["FEED_ROWS_SCHEMA", "PRICE_PANEL_SCHEMA", "load_price_panel", "read_feed_rows", "read_table"]
