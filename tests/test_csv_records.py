"""CSV files with line breaks inside quotes, also when Spark splits the files."""

from __future__ import annotations

import csv
import random
import uuid

import pytest

from coursestats.operators.tables import ConstraintViolation
from coursestats.plans import pipelines
from coursestats.schema import LOG_COLUMN_NAMES
from coursestats.sources.csv_records import read_csv_records
from coursestats.workspace import Workspace, checkpoint_root


def write_file(spark, text):
    """A file in the test's own checkpoint folder."""
    path = checkpoint_root(spark).removeprefix("file:") + f"/csv-{uuid.uuid4().hex}"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


@pytest.fixture(params=[128 * 1024 * 1024, 100])
def split_bytes(spark, request):
    """Whole files and files cut into blocks of 100 bytes."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, request.param)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_match_a_csv_reader(spark, split_bytes, ending):
    rng = random.Random(5)
    pieces = ["a", "Ж", ",", '""', "\n", " ", "\r\n", ""]
    rows = []
    for i in range(300):
        inside = "".join(rng.choices(pieces, k=rng.randint(0, 12 if i % 7 else 90)))
        rows.append(rng.choice([f'{i},"{inside}",x', f"{i},plain,", f'{i},"","{inside}"']))
    text = ending.join(["h1,h2,h3", *rows]) + ending
    found = read_csv_records(spark, write_file(spark, text)).orderBy("line_no").collect()
    assert [r.line for r in found] == ["h1,h2,h3", *rows]
    assert list(csv.reader([r.line for r in found][1:2])) == list(csv.reader(rows[:1]))
    starts, line = [], 1
    for row in ["h1,h2,h3", *rows]:
        starts.append(line)
        line += row.count("\n") + 1
    assert [r.line_no for r in found] == starts


def test_open_quote_is_reported(spark):
    with pytest.raises(ConstraintViolation, match="never closed"):
        read_csv_records(spark, write_file(spark, 'a,b\n1,"open\n2,x\n'))


HEADER = ",".join(LOG_COLUMN_NAMES)
GOOD = '1,2,3,4,"1,5",5,,6,,7,,8,"","5 ""a""\nb",x,07,1, y ,z,2,1,\n'


def test_first_load_keeps_values_and_a_bad_file_changes_nothing(spark):
    departments = write_file(spark, 'id,name\n7,"A\nB"\n')
    ws = Workspace(spark)
    loaded = pipelines.first_load_from_csv(spark, write_file(spark, HEADER + "\n" + GOOD * 2), departments, ws)
    row = (1, 2, 3, 4, "1,5", 5, None, 6, None, 7, None, 8, "", '5 "a"\nb', "x", "07", "1", " y ", "z", 2, 1, None, 7)
    assert [tuple(r) for r in loaded.collect()] == [row, row]
    bad_logs = ["1,2\n", GOOD.replace("1,2,3", "1,2.5,3"), GOOD.replace("07", "7x"), GOOD.replace(",z,", f",{'z' * 256},")]
    bad_departments = ["id,name\n7,A\n7,B\n", "id,name\n,A\n", "id,name\n7,\n"]
    for logs, depts in [*((HEADER + "\n" + GOOD + b, None) for b in bad_logs), *((HEADER + "\n", d) for d in bad_departments)]:
        with pytest.raises(Exception):
            pipelines.first_load_from_csv(
                spark, write_file(spark, logs), write_file(spark, depts) if depts else departments, ws)
        assert spark.table(ws.table("user_logs")).count() == 2
        assert [tuple(r) for r in spark.table(ws.table("departments")).collect()] == [(7, "A\nB")]


def test_files_without_line_breaks_in_fields_are_read_in_one_pass(spark):
    records = read_csv_records(spark, write_file(spark, 'a,b\n1,"x, y"\n2,z\n'))
    assert records._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
    assert [r.line for r in records.orderBy("line_no").collect()] == ["a,b", '1,"x, y"', "2,z"]
