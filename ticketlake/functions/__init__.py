"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from ticketlake.functions.parsing import (
    CODE_FIELDS,
    RAW_FIELDS,
    TEXT_FIELDS,
    TIME_FIELDS,
    TIME_FORMAT,
    blank_to_null,
    code_is_valid,
    is_blank,
    parse_code,
    parse_time,
    time_is_valid,
)
from ticketlake.functions.derived import (
    AGE_BUCKETS,
    age_bucket,
    age_days,
    month_of,
    standardize_category,
)

__all__ = [
    "AGE_BUCKETS",
    "CODE_FIELDS",
    "RAW_FIELDS",
    "TEXT_FIELDS",
    "TIME_FIELDS",
    "TIME_FORMAT",
    "age_bucket",
    "age_days",
    "blank_to_null",
    "code_is_valid",
    "is_blank",
    "month_of",
    "parse_code",
    "parse_time",
    "standardize_category",
    "time_is_valid",
]
