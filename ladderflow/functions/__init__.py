"""Column expressions shared by the operators and reports."""

from ladderflow.functions.columns import (
    ASSET_CLASS_RULES, BUCKET_EDGES, BUCKET_LABELS, DAY_COUNT, EOK, OTHER_CLASS,
    asset_class, bucket_series_no, compact_date, duration_bucket, flow_direction,
    grouped_number, in_eok, is_number_text, iso_date, landing_order, money_text, residual_duration,
)

__all__ = [
    "ASSET_CLASS_RULES", "BUCKET_EDGES", "BUCKET_LABELS", "DAY_COUNT", "EOK", "OTHER_CLASS",
    "asset_class", "bucket_series_no", "compact_date", "duration_bucket", "flow_direction",
    "grouped_number", "in_eok", "is_number_text", "iso_date", "landing_order", "money_text", "residual_duration",
]
