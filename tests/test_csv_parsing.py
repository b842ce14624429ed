"""The column-expression CSV parser against a hand-written character-by-character reader."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, sf_dir
from csv_by_hand import classify_line, split_line
from coursestats.functions.csv import csv_field_value, csv_fields, has_open_quote
from coursestats.schema import LOG_COLUMN_NAMES
from coursestats.sources.lines import parse_export_lines

# Made-up lines that exercise quoting, empty fields and bad integers.
TRICKY = [
    ",a", ",,", "a,,b", "", ",", '"",x', 'a,""', ',"q,r",', 'x""y,z', '"x ""y"", z"',
    'a"b"c,d', '"a""b"', '"""a"', '"a"""', '"open,', 'a,"b', '"a"x"b",c', '"",""',
]


def test_split_matches_hand_written_reader(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "line string")
    got = df.select(
        "line", has_open_quote("line").alias("open"),
        csv_fields("line").alias("raw"),
    ).collect()
    for row in got:
        want = split_line(row.line)
        if want is None:
            assert row.open, row.line
            continue
        assert not row.open, row.line
        values = spark.createDataFrame([(f,) for f in row.raw], "f string").select(
            csv_field_value("f").alias("v")).collect()
        assert [v.v for v in values] == want, row.line


def _made_up_lines():
    good = ["1001", "7", "19", "5", "2,5", "3", "1", "0", "0", "2", "2", "0", "0", "5",
            "экзамен", "12", "1", "очная", "бакалавриат", "4", "2", "01.06.2026"]

    def line(values):
        return ",".join(f'"{v}"' if "," in v else v for v in values)

    lines = [line(good)]
    lines.append(line(good).replace("1001,7", " +7,-3", 1))
    lines.append(line(["x" if i == 0 else v for i, v in enumerate(good)]))
    lines.append(line(["7.0" if i == 2 else v for i, v in enumerate(good)]))
    lines.append(line(["2147483648" if i == 1 else v for i, v in enumerate(good)]))
    lines.append(line(["" if i in (0, 4, 13) else v for i, v in enumerate(good)]))
    lines.append(line(good[:21]))
    lines.append(line(good + ["extra"]))
    lines.append(line(["я" * 256 if i == 14 else v for i, v in enumerate(good)]))
    lines.append(line(["я" * 255 if i == 14 else v for i, v in enumerate(good)]))
    lines.append(line(good).replace("экзамен", '"экзамен ""A"", 2"'))
    lines.append(line(good).replace("экзамен", '"экзамен'))
    return lines


def _check_parse(spark, lines_df):
    parsed = parse_export_lines(lines_df).collect()
    assert parsed, "no data lines"
    for row in parsed:
        reason, values = classify_line(row.line)
        assert row.reason == reason, (row.line, row.reason, reason)
        if reason is None:
            assert [row[c] for c in LOG_COLUMN_NAMES] == values, row.line


def test_made_up_export_lines(spark):
    rows = [("f.csv", 1, "header")] + [
        ("f.csv", i + 2, text) for i, text in enumerate(_made_up_lines())]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    _check_parse(spark, df)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_export_lines(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.exists(os.path.join(path, "export_lines.parquet")):
        pytest.skip(f"no {folder} tables")
    df = spark.read.parquet(os.path.join(path, "export_lines.parquet"))
    _check_parse(spark, df)


def test_headers_and_empty_lines_are_skipped(spark):
    df = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "export_lines.parquet"))
    parsed = parse_export_lines(df)
    assert parsed.where("line_no = 1 OR line = ''").count() == 0
    n_data = df.where("line_no <> 1 AND line <> ''").count()
    assert parsed.count() == n_data
