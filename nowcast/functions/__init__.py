"""Column -> Column functions: calendar fields, metric arithmetic, label text and maps."""

from nowcast.functions.calendar import (
    audit_stamp,
    day_key,
    days_to_month_end,
    frac_of_month,
    month_key,
    month_of_year,
    parse_date,
    same_day_previous_month,
    shift_month_key,
    start_of_next_month,
    weekday,
)
from nowcast.functions.metrics import (
    METRICS,
    damped_ratio,
    nan_to_null,
    require_whole,
    safe_div,
    sum_or_zero,
    truncate_metric,
)
from nowcast.functions.text import (
    OTHER_BUCKET,
    bucket_label,
    equals_ignoring_case,
    fold_label,
    fold_label_text,
    map_lookup_default,
    parse_json_map,
    sanitize_label,
    strip_quotes,
)

__all__ = [
    "METRICS",
    "OTHER_BUCKET",
    "audit_stamp",
    "bucket_label",
    "damped_ratio",
    "day_key",
    "days_to_month_end",
    "equals_ignoring_case",
    "fold_label",
    "fold_label_text",
    "frac_of_month",
    "map_lookup_default",
    "month_key",
    "month_of_year",
    "nan_to_null",
    "parse_date",
    "parse_json_map",
    "require_whole",
    "safe_div",
    "same_day_previous_month",
    "sanitize_label",
    "shift_month_key",
    "start_of_next_month",
    "strip_quotes",
    "sum_or_zero",
    "truncate_metric",
    "weekday",
]
