"""CSV files stored line by line in a table, parsed with column expressions.

The export tables hold one row per line of a CSV file (``file_name``,
``line_no``, ``line``).  Parsing them as columns keeps the file and line
number of every value, lets bad lines be reported instead of failing the
job, and runs in parallel over any number of files of any size: nothing here
needs the lines of a file to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.functions.csv import csv_field_value, csv_fields, has_open_quote
from coursestats.functions.numbers import INT_TEXT_PATTERN
from coursestats.schema import (
    INT_COLUMNS,
    LOG_COLUMN_NAMES,
    MAX_TEXT_LENGTH,
    TEXT_COLUMNS,
)

# Why a data line fails the load, in the order the checks apply.
OPEN_QUOTE = "open_quote"
FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"
TOO_LONG = "too_long"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and other than empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the export files, split and typed, with the reason it is bad.

    Output: the input columns other than ``line`` kept as they are, ``line``,
    ``reason`` (NULL for a good line, else 'open_quote', 'field_count',
    'bad_integer' or 'too_long', the first that applies) and the 22 activity
    columns bound by position.  Integer columns are NULL when their field is
    bad; text columns hold the unquoted field.

    The split and the unquoted values are computed in their own steps so
    that each regular expression runs once per field.
    """
    keep = [c for c in lines.columns if c != "line"]
    n_expected = len(LOG_COLUMN_NAMES)
    split = data_lines(lines).select(
        *keep,
        F.col("line"),
        has_open_quote(F.col("line")).alias("_open"),
    ).select(
        *keep, "line", "_open",
        F.when(~F.col("_open"), csv_fields(F.col("line"))).alias("_fields"),
    )
    # The values come out of a one-row generator: a filter on the reason
    # cannot be pushed below it, so the split is not re-evaluated inside
    # the filter once per field that refers to it.
    valued = split.select(
        *keep, "line", "_open",
        F.inline(F.array(F.struct(
            F.size("_fields").alias("_n"),
            *[csv_field_value(F.get(F.col("_fields"), i)).alias(f"_v_{name}")
              for i, name in enumerate(LOG_COLUMN_NAMES)],
        ))),
    )
    v = {name: F.col(f"_v_{name}") for name in LOG_COLUMN_NAMES}
    as_int = {c: v[c].try_cast("int") for c in INT_COLUMNS}
    bad_integer = _any([
        v[c].isNotNull() & (~v[c].rlike(INT_TEXT_PATTERN) | as_int[c].isNull())
        for c in INT_COLUMNS
    ])
    too_long = _any([F.length(v[c]) > MAX_TEXT_LENGTH for c in TEXT_COLUMNS])
    reason = (
        F.when(F.col("_open"), F.lit(OPEN_QUOTE))
        .when(F.col("_n") != n_expected, F.lit(FIELD_COUNT))
        .when(bad_integer, F.lit(BAD_INTEGER))
        .when(too_long, F.lit(TOO_LONG))
    )
    typed = [(as_int[c] if c in INT_COLUMNS else v[c]).alias(c) for c in LOG_COLUMN_NAMES]
    return valued.select(*keep, "line", reason.alias("reason"), *typed)


def parse_department_lines(lines: DataFrame) -> DataFrame:
    """The data lines of a departments CSV file, split into ``id`` and ``department_name``.

    Output: ``file_name``, ``line_no``, ``id`` (bigint, NULL when the field is
    not an integer), ``department_name`` and ``reason``, NULL for a good line.
    A good line has two fields, an integer id and a non-NULL name of at most
    255 characters.  Duplicate ids are a property of the whole file and are
    checked by the caller.
    """
    rows = data_lines(lines)
    open_quote = has_open_quote(F.col("line"))
    fields = F.when(~open_quote, csv_fields(F.col("line")))
    staged = rows.select(
        "file_name", "line_no", open_quote.alias("_open"), fields.alias("_fields"),
    )
    id_text = csv_field_value(F.get(F.col("_fields"), 0))
    name = csv_field_value(F.get(F.col("_fields"), 1))
    reason = (
        F.when(F.col("_open"), F.lit(OPEN_QUOTE))
        .when(F.size(F.col("_fields")) != 2, F.lit(FIELD_COUNT))
        .when(id_text.isNull(), F.lit("null_key"))
        .when(~id_text.rlike(INT_TEXT_PATTERN) | id_text.try_cast("long").isNull(),
              F.lit(BAD_INTEGER))
        .when(name.isNull(), F.lit("null_value"))
        .when(F.length(name) > MAX_TEXT_LENGTH, F.lit(TOO_LONG))
    )
    return staged.select(
        "file_name",
        "line_no",
        F.when(id_text.rlike(INT_TEXT_PATTERN), id_text.try_cast("long")).alias("id"),
        name.alias("department_name"),
        reason.alias("reason"),
    )
