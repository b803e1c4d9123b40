"""Column functions: text clean-up and parsers, all native Spark expressions."""

from subscriber_analytics.functions.parsing import (
    as_of_date,
    business_date,
    days_since,
    narrow_metric,
    parse_date_lenient,
    parse_date_strict,
    parse_flag,
    parse_int,
    parse_money,
    parse_plain_double,
    round_to_cents,
    utc_date,
    utc_wall_clock,
)
from subscriber_analytics.functions.text import (
    WHITESPACE,
    capitalize_label,
    normalize_email,
    normalize_name,
    null_if_empty,
    strip_text,
)

__all__ = [
    "WHITESPACE",
    "as_of_date",
    "business_date",
    "capitalize_label",
    "days_since",
    "narrow_metric",
    "normalize_email",
    "normalize_name",
    "null_if_empty",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_flag",
    "parse_int",
    "parse_money",
    "parse_plain_double",
    "round_to_cents",
    "strip_text",
    "utc_date",
    "utc_wall_clock",
]
