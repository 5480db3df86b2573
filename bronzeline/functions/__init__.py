"""Column-level functions: cleaning rules, landing-path parsing and text normalisation."""

from bronzeline.functions.rules import (
    apply_rule,
    csv_field_count,
    decimal,
    flag,
    folder_value,
    integer,
    is_calendar_date,
    non_empty_id,
    normalised_text,
    plain_number,
    quarter_key,
    trim_spaces,
    typed_double,
    typed_int,
)

__all__ = [
    "apply_rule",
    "csv_field_count",
    "decimal",
    "flag",
    "folder_value",
    "integer",
    "is_calendar_date",
    "non_empty_id",
    "normalised_text",
    "plain_number",
    "quarter_key",
    "trim_spaces",
    "typed_double",
    "typed_int",
]
