"""Readers for the shop's tables: action log, dimensions and ad-click data."""

from clickpulse.sources.tables import (
    read_ad_blacklist,
    read_ad_click_log,
    read_ad_user_click_count,
    read_city_area,
    read_product_info,
    read_raw_actions,
    read_table,
    read_user_info,
    scan_actions,
    table_path,
)

__all__ = [
    "read_ad_blacklist",
    "read_ad_click_log",
    "read_ad_user_click_count",
    "read_city_area",
    "read_product_info",
    "read_raw_actions",
    "read_table",
    "read_user_info",
    "scan_actions",
    "table_path",
]
