"""Column expressions used across the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from coursestats.functions.csv import csv_field_value, csv_fields, has_open_quote
from coursestats.functions.dates import parse_assessment_date
from coursestats.functions.numbers import (
    decimal_comma_number,
    int_or_null,
    is_int_text,
    mean_to_two_places,
    strict_int,
)
from coursestats.functions.text import decode_funding, sorted_distinct_join

__all__ = [
    "csv_field_value",
    "csv_fields",
    "decimal_comma_number",
    "decode_funding",
    "has_open_quote",
    "int_or_null",
    "is_int_text",
    "mean_to_two_places",
    "parse_assessment_date",
    "sorted_distinct_join",
    "strict_int",
]
