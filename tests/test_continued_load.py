"""Loads that go on where an earlier run under the same name ended."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from conftest import sf_dir
from coursestats.plans import loading, pipelines
from coursestats.sources.tables import read_table
from coursestats.workspace import Workspace

BY_DEPARTMENT = """SELECT department_name, count(*), count(DISTINCT userid), count(DISTINCT courseid)
                   FROM enriched_user_logs GROUP BY department_name"""


def test_later_runs_add_only_new_files(spark):
    data_dir = sf_dir("sf0.001")
    exports = read_table(spark, data_dir, "export_lines")
    departments = read_table(spark, data_dir, "department_lines")
    name = Workspace(spark).name
    first = Workspace(spark, name=name)
    pipelines.continue_portal_load(
        spark, exports.where(F.col("exported_at") < "2026-06-01"), departments, first)
    recorded = spark.table(first.table("export_ledger")).count()
    assert 0 < recorded < exports.select("file_name").distinct().count()
    # A new catalog knows none of the tables; their files are all that lasts.
    for view in ("enriched_user_logs", "user_logs"):
        spark.sql(f"DROP VIEW {first.table(view)}")
    for table in ("loaded_exports", "export_ledger", "departments"):
        spark.sql(f"DROP TABLE {first.table(table)}")
    want = duckdb_rows(loading.EXPORTS_BY_DEPARTMENT_SQL, data_dir)
    for _ in range(2):
        ws = Workspace(spark, name=name)
        pipelines.continue_portal_load(spark, exports, departments, ws)
        assert_same_rows(spark_rows(ws.sql(BY_DEPARTMENT)), want)
        ledger = spark.table(ws.table("export_ledger"))
        assert ledger.count() == exports.select("file_name").distinct().count()
