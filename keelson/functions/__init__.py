"""Column expressions shared by the reports and loaders (all JVM-side)."""

from keelson.functions.scalars import (
    csv_field_count,
    csv_fields,
    day_name,
    empty_to_null,
    iso_time_text,
    last_four,
    matches_prefix,
    month_name,
    period_key,
    ratio_percent_half_up,
    text_to_date,
    text_to_timestamp,
    whole_number,
)

__all__ = [
    "csv_field_count", "csv_fields", "day_name", "empty_to_null", "iso_time_text", "last_four",
    "matches_prefix", "month_name", "period_key",
    "ratio_percent_half_up", "text_to_date", "text_to_timestamp", "whole_number",
]
