"""Column expressions shared by the jobs."""

from feedloom.functions.dates import (
    date_from_filename,
    parse_date_lenient,
    utc_day,
    valid_yyyymmdd_int,
    yyyymmdd_int,
)
from feedloom.functions.text import (
    bronze_column_name,
    bronze_name,
    is_delete_action,
    key_rule_name,
    numeric_key,
    split_key_list,
    split_key_list_py,
    status_class,
)

__all__ = [
    "bronze_column_name",
    "bronze_name",
    "date_from_filename",
    "is_delete_action",
    "key_rule_name",
    "numeric_key",
    "parse_date_lenient",
    "split_key_list",
    "split_key_list_py",
    "status_class",
    "utc_day",
    "valid_yyyymmdd_int",
    "yyyymmdd_int",
]
