"""Column-level functions: strict date parsing, calendar fields, hashed noise."""

from tessera.functions.dates import (calendar_features, concat_columns, month_name_to_date,
                                     month_year_to_date, pad_left, parse_date)

__all__ = [
    "parse_date", "pad_left", "concat_columns", "month_year_to_date", "month_name_to_date",
    "calendar_features",
]
