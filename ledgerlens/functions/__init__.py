"""Column expressions: ``Column -> Column`` functions built from Spark SQL functions."""

from ledgerlens.functions.dates import elapsed_days, lifetime_months, parse_iso_timestamp
from ledgerlens.functions.text import (
    blank_to_null,
    class_day,
    class_time,
    class_type,
    client_id,
    outward_postcode,
    outward_postcode_inward_stripped,
    standardize_email,
    standardize_name,
    trim_space,
)

__all__ = [
    "blank_to_null",
    "class_day",
    "class_time",
    "class_type",
    "client_id",
    "elapsed_days",
    "lifetime_months",
    "outward_postcode",
    "outward_postcode_inward_stripped",
    "parse_iso_timestamp",
    "standardize_email",
    "standardize_name",
    "trim_space",
]
