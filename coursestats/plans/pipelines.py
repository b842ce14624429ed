"""Table-maintaining pipelines: first load, incremental export loads, merges and reloads.

Each pipeline works on tables of a ``Workspace``.  Writes follow three rules
so that a job can stop at any moment and be run again:

* a table is replaced by writing a new version folder and then pointing the
  table at it, so a failed write leaves the old version in place;
* appended rows carry the id of their batch, and a batch only counts once a
  ledger row records it, so rows of a batch that stopped midway are never
  seen and the batch is simply redone;
* nothing is deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursestats.operators.joins import bounded_broadcast, enriched_logs, with_possible_match
from coursestats.operators.tables import (
    ConstraintViolation,
    append_table,
    create_partitioned_table_if_absent,
    create_table_if_absent,
    enforce,
    replace_table,
    unsorted_partition_writes,
    upsert_partitions,
)
from coursestats.plans import loading, reports
from coursestats.schema import (
    LOG_COLUMN_NAMES,
    NULL_WEEK_PARTITION,
    WEEK_PARTITION,
    user_logs_schema,
)
from coursestats.sources.csv_files import read_departments_csv, read_user_logs_csv
from coursestats.sources.csv_records import read_csv_records
from coursestats.workspace import Workspace

log = logging.getLogger(__name__)

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("exported_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
])

# Where a merged row came from; NULL for rows that no export has replaced.
ORIGIN = {"exported_at": "timestamp_ntz", "file_name": "string", "line_no": "bigint"}

LOADED = "loaded"
REJECTED = "rejected"


def _loaded_rows_schema(with_depart_id: bool = False) -> T.StructType:
    fields = [T.StructField("file_name", T.StringType(), True),
              T.StructField("line_no", T.LongType(), True)]
    fields += list(user_logs_schema(with_depart_id).fields)
    fields.append(T.StructField("batch_id", T.StringType(), True))
    return T.StructType(fields)


def committed_rows(spark: SparkSession, target: str, ledger: str) -> DataFrame:
    """Rows of ``target`` whose batch the ledger records; rows of unfinished batches are hidden."""
    batches = spark.table(ledger).where(F.col("status") == LOADED).select("batch_id").distinct()
    return spark.table(target).join(bounded_broadcast(batches), "batch_id", "left_semi")


def pending_files(spark: SparkSession, lines: DataFrame, ledger: str) -> list[tuple[str, object]]:
    """Files of ``lines`` not yet in the ledger, in export order (time, then name).

    Only file names reach the driver: one row per file, never the lines.
    """
    files = lines.groupBy("file_name").agg(F.max("exported_at").alias("exported_at"))
    done = spark.table(ledger).select("file_name")
    todo = files.join(done, "file_name", "left_anti").orderBy("exported_at", "file_name")
    return [(r.file_name, r.exported_at) for r in todo.collect()]


def incremental_export_load(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    ledger: str,
    ws: Workspace,
    files_per_batch: int = 16,
    with_depart_id: bool = False,
) -> DataFrame:
    """Append every export file not yet recorded, a batch of files at a time, in export order.

    Each file is parsed and checked alone: an accepted file's rows are
    appended, a rejected file adds none, and both are recorded in ``ledger``
    after the rows are written.  A file recorded once is never read again: each
    batch names its files in a filter that reaches the scan.  After a stop,
    running again finishes the work and the result equals one uninterrupted run.

    ``with_depart_id`` also stores the integer department key of every row; a code that
    is not an integer then fails its batch, and nothing of the batch is recorded.

    Returns the committed rows: ``file_name``, ``line_no`` and the 22 columns.
    """
    create_table_if_absent(
        spark, target, _loaded_rows_schema(with_depart_id), ws.new_location("loaded"))
    create_table_if_absent(spark, ledger, LEDGER_SCHEMA, ws.new_location("ledger"))
    todo = pending_files(spark, lines, ledger)
    batches = [todo[i:i + files_per_batch] for i in range(0, len(todo), files_per_batch)]
    for batch in batches:
        batch_id = uuid.uuid4().hex
        batch_lines = lines.where(F.col("file_name").isin([name for name, _ in batch]))
        parsed = loading.stage_parsed_lines(batch_lines)
        status = loading.materialise_small(loading.export_file_status(batch_lines, parsed))
        rows = loading.accepted_export_rows(batch_lines, status, parsed).drop(
            "exported_at").withColumn(
            "batch_id", F.lit(batch_id))
        if with_depart_id:
            rows = loading.add_depart_id(rows)
        spark_columns = spark.table(target).columns
        rows.select(*spark_columns).write.insertInto(target)
        entries = status.select(
            "file_name", "exported_at",
            F.when(F.col("accepted"), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
            F.lit(batch_id).alias("batch_id"),
            F.when(F.col("accepted"), F.col("data_lines")).otherwise(F.lit(0)).cast("long")
            .alias("n_rows"),
        )
        entries.coalesce(1).write.insertInto(ledger)
        loading.report_rejected_files(status)
    return committed_rows(spark, target, ledger).select(
        "file_name", "line_no", *LOG_COLUMN_NAMES)


def append_user_logs(spark: SparkSession, lines: DataFrame, table: str, ws: Workspace) -> DataFrame:
    """Append the accepted export rows to ``table``, creating it with the 22 columns if absent.

    Existing files of the table are never rewritten.
    """
    create_table_if_absent(spark, table, user_logs_schema(), ws.new_location("user_logs"))
    rows = loading.load_log_exports(lines).select(*LOG_COLUMN_NAMES)
    append_table(rows, table, ws.new_location("user_logs"))
    return spark.table(table)


def week_partition() -> Column:
    """The week partition of a row: its week, or a fixed value when the week is NULL."""
    return F.coalesce(F.col("num_week"), F.lit(NULL_WEEK_PARTITION))


def is_week_partitioned(spark: SparkSession, table: str) -> bool:
    """True when ``table`` is partitioned by the week partition column."""
    return any(c.isPartition and c.name == WEEK_PARTITION
               for c in spark.catalog.listColumns(table))


def _merge_into_weeks(current: DataFrame, updates: DataFrame) -> DataFrame:
    """New rows of the touched weeks: current rows, upserted with the export rows.

    Rows that came from an export keep its time, file and line.  They compete with
    the new rows, so the newest version wins whatever order files are merged in, and
    a row without a full key replaces itself when its file is merged again.  Current rows
    whose key is not among the new ones stay as they are and are not shuffled.
    """
    columns = [*LOG_COLUMN_NAMES, *ORIGIN]
    full_key = " AND ".join(f"{c} IS NOT NULL" for c in loading.KEY_COLUMNS)
    marked = with_possible_match(
        current.select(*columns), updates.where(full_key), loading.KEY_COLUMNS, "_competes")
    competes = F.when(F.expr(full_key), F.col("_competes")).otherwise(F.col("file_name").isNotNull())
    current, others = marked.where(competes), marked.where(~competes)
    exported = current.where("file_name IS NOT NULL").select(*columns).unionByName(
        updates.select(*columns))
    newest = (
        exported.where(full_key).groupBy(*loading.KEY_COLUMNS)
        .agg(F.max_by(F.struct(*columns), F.struct("exported_at", "line_no", "file_name")).alias("row"))
        .select("row.*"))
    kept = current.where("file_name IS NULL").join(
        updates.select(*loading.KEY_COLUMNS), loading.KEY_COLUMNS, "left_anti")
    keyless = exported.where(f"NOT ({full_key})").dropDuplicates(["file_name", "line_no"])
    return (others.select(*columns).unionByName(kept.select(*columns)).unionByName(newest)
            .unionByName(keyless).withColumn(WEEK_PARTITION, week_partition()))


def _store_by_week(spark: SparkSession, rows: DataFrame, table: str, ws: Workspace) -> None:
    """Write ``rows`` partitioned by week to a new folder and make ``table`` that table.

    The new table is complete under its own name before the old entry goes and it
    takes over; ``_finish_replacement`` completes that step after a stop.  The old
    table's files stay where they are.
    """
    location = ws.new_location("user_logs")
    # Most rows come straight from the old table; they are neither shuffled nor sorted by week.
    with unsorted_partition_writes(spark):
        rows.withColumn(WEEK_PARTITION, week_partition()).write.partitionBy(
            WEEK_PARTITION).mode("errorifexists").parquet(location)
    schema = spark.read.parquet(location).schema
    successor = _successor(table)
    spark.sql(f"DROP TABLE IF EXISTS {successor}")
    create_partitioned_table_if_absent(spark, successor, schema, WEEK_PARTITION, location)
    spark.sql(f"ALTER TABLE {successor} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE {table}")
    _finish_replacement(spark, table)


def _successor(table: str) -> str:
    return f"{table[:-1]}_by_week`" if table.endswith("`") else f"{table}_by_week"


def _finish_replacement(spark: SparkSession, table: str) -> None:
    """Give a complete successor the name of ``table`` when that name is free."""
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(_successor(table)):
        spark.sql(f"ALTER TABLE {_successor(table)} RENAME TO {table}")
        spark.catalog.refreshTable(table)


def merge_exports_into(
    spark: SparkSession, lines: DataFrame, table: str, ledger: str, ws: Workspace
) -> DataFrame:
    """Upsert the export files not yet merged into ``table``; returns its 22 activity columns.

    See ``merge_new_exports``.
    """
    merge_new_exports(spark, lines, table, ledger, ws)
    return spark.table(table).select(*LOG_COLUMN_NAMES)


def merge_new_exports(
    spark: SparkSession, lines: DataFrame, table: str, ledger: str, ws: Workspace,
    before_change: Callable[[list[int]], None] = lambda weeks: None,
) -> None:
    """Upsert the export files not yet merged into ``table`` and record them.

    The first merge writes the merged table partitioned by week; later
    merges rewrite only the week partitions that the new export rows touch,
    each into a new folder that its partition is pointed at after the write
    succeeded.  A managed table stays one folder, which every merge writes anew, because
    dropping it for a partitioned one would delete its files.  Files already recorded in
    ``ledger`` are skipped, so running the merge again with the same exports leaves the
    table as it is.  ``before_change`` is told the week partitions that will be replaced.
    """
    _finish_replacement(spark, table)
    create_table_if_absent(spark, ledger, LEDGER_SCHEMA, ws.new_location("merge_ledger"))
    todo = pending_files(spark, lines, ledger)
    if not todo:
        return
    names = spark.createDataFrame([(f,) for f, _ in todo], "file_name string")
    new_lines = lines.join(bounded_broadcast(names), "file_name", "left_semi")
    parsed = loading.stage_parsed_lines(new_lines)
    status = loading.materialise_small(loading.export_file_status(new_lines, parsed))
    updates = loading.accepted_export_rows(new_lines, status, parsed)
    weeks = status.where("accepted").select(F.explode("weeks").alias("num_week")).distinct()
    before_change([row.num_week for row in weeks.collect()] + [NULL_WEEK_PARTITION])
    if is_week_partitioned(spark, table):
        upsert_partitions(updates.withColumn(WEEK_PARTITION, week_partition()), table, WEEK_PARTITION,
                          _merge_into_weeks, ws.new_location("user_logs"))
    else:
        current = spark.table(table)
        missing = {name: kind for name, kind in ORIGIN.items() if name not in current.columns}
        columns = [*LOG_COLUMN_NAMES, *ORIGIN]
        current = current.withColumns(
            {name: F.lit(None).cast(kind) for name, kind in missing.items()}).select(*columns)
        merged = _merge_into_weeks(current, updates).select(*columns)
        if spark.catalog.getTable(table).tableType == "MANAGED":
            if missing:
                added = ", ".join(f"{name} {kind}" for name, kind in missing.items())
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
            replace_table(merged, table, ws.new_location("user_logs"))
        else:
            _store_by_week(spark, merged, table, ws)
    batch_id = uuid.uuid4().hex
    status.select(
        "file_name", "exported_at",
        F.when(F.col("accepted"), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.lit(batch_id).alias("batch_id"),
        F.col("data_lines").cast("long").alias("n_rows"),
    ).coalesce(1).write.insertInto(ledger)


def reload_departments(
    spark: SparkSession, department_lines: DataFrame, table: str, ws: Workspace
) -> DataFrame:
    """Replace ``table`` with the validated contents of the departments CSV file.

    Validation runs before anything is written; on failure the exception
    propagates and the table keeps its old rows.  Running it twice gives the
    same table.
    """
    depts = loading.departments_from_lines(department_lines)
    return replace_table(depts, table, ws.new_location("departments"))


def define_enriched_view(spark: SparkSession, logs_table: str, depts_table: str,
                         view: str) -> DataFrame:
    """Create or replace the view of every log row with its department name."""
    spark.sql(
        f"""CREATE OR REPLACE VIEW {view} AS
        SELECT l.userid, l.courseid, d.department_name
        FROM {logs_table} l LEFT JOIN {depts_table} d
          ON CAST(TRY_CAST(l.depart AS INT) AS BIGINT) = d.id"""
    )
    return spark.table(view)


def initial_portal_load(
    spark: SparkSession, export_lines: DataFrame, department_lines: DataFrame, ws: Workspace
) -> DataFrame:
    """The whole first load, returning the two load counts.

    Parses the exports (rejecting bad files whole, and reporting them) and
    the departments file (failing on any bad line), derives ``depart_id``,
    checks the load constraints, writes both tables, defines the enriched
    view and prints a ten-row preview of it.
    """
    parsed = loading.stage_parsed_lines(export_lines)
    status = loading.materialise_small(loading.export_file_status(export_lines, parsed))
    loading.report_rejected_files(status)
    logs = loading.accepted_export_rows(export_lines, status, parsed).select(*LOG_COLUMN_NAMES)
    return _load_portal_tables(spark, logs, loading.departments_from_lines(department_lines), ws)


def load_portal_files(
    spark: SparkSession, logs_path: str, departments_path: str, ws: Workspace
) -> DataFrame:
    """The first load straight from CSV files, returning the two load counts.

    Here any bad line in any file stops the load.  Tables that ``ws`` already has then
    keep their rows, because a table changes only after its new version is complete.
    """
    return _load_portal_tables(
        spark, read_user_logs_csv(spark, logs_path), read_departments_csv(spark, departments_path), ws)


def first_load_from_csv(
    spark: SparkSession, logs_path: str, departments_path: str, ws: Workspace
) -> DataFrame:
    """The first load from CSV files whose fields may hold line breaks; returns the stored ``user_logs``.

    Both files are checked before a table changes: a record with the wrong number of
    fields, text that is no integer or over-long text, and a NULL or repeated department
    stop the load, and the error names one place.  Stored tables then keep their rows.
    """
    parsed = loading.stage_parsed_lines(read_csv_records(spark, logs_path))
    bad = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason").first()
    if bad:
        raise ConstraintViolation(f"load stopped: {bad.file_name}, line {bad.line_no}: {bad.reason}")
    depts = loading.departments_from_lines(read_csv_records(spark, departments_path))
    counts = _load_portal_tables(spark, parsed.select(*LOG_COLUMN_NAMES), depts, ws)
    counts.show(truncate=False)
    return spark.table(ws.table("user_logs"))


def _load_portal_tables(
    spark: SparkSession, logs: DataFrame, depts: DataFrame, ws: Workspace
) -> DataFrame:
    """Check both tables, write them, define and preview the view, and count what was loaded."""
    logs = loading.add_depart_id(logs)
    enforce(loading.constraint_violations(depts, logs))
    logs_table, depts_table = ws.table("user_logs"), ws.table("departments")
    stored_logs = replace_table(logs, logs_table, ws.new_location("user_logs"))
    stored_depts = replace_table(depts, depts_table, ws.new_location("departments"))
    view = define_enriched_view(spark, logs_table, depts_table, ws.table("enriched_user_logs"))
    view.show(10, truncate=False)
    return reports.load_audit(stored_logs, stored_depts)


def continue_portal_load(
    spark: SparkSession, export_lines: DataFrame, department_lines: DataFrame, ws: Workspace
) -> DataFrame:
    """Bring the lasting tables of a named workspace up to date; returns the two load counts.

    The first call loads everything and later ones append only the export files that
    the workspace has not recorded.  Rows and file record stay in fixed folders of the
    workspace, so a session with a new catalog finds them again.  In the workspace's
    database, plain SQL can use ``user_logs`` (the rows of recorded files),
    ``departments`` and ``enriched_user_logs``.  The departments file is checked before
    anything is written.
    """
    depts = loading.departments_from_lines(department_lines)
    enforce(loading.constraint_violations(
        depts, spark.createDataFrame([], user_logs_schema())))
    rows, ledger = ws.table("loaded_exports"), ws.table("export_ledger")
    create_table_if_absent(spark, rows, _loaded_rows_schema(True), ws.lasting_location("loaded_exports"))
    create_table_if_absent(spark, ledger, LEDGER_SCHEMA, ws.lasting_location("export_ledger"))
    incremental_export_load(spark, export_lines, rows, ledger, ws, with_depart_id=True)
    stored_depts = replace_table(depts, ws.table("departments"), ws.new_location("departments"))
    columns = ", ".join([*LOG_COLUMN_NAMES, "depart_id"])
    spark.sql(
        f"""CREATE OR REPLACE VIEW {ws.table("user_logs")} AS
        SELECT {columns} FROM {rows}
        WHERE batch_id IN (SELECT batch_id FROM {ledger} WHERE status = '{LOADED}')"""
    )
    define_enriched_view(
        spark, ws.table("user_logs"), ws.table("departments"), ws.table("enriched_user_logs"))
    return reports.load_audit(spark.table(ws.table("user_logs")), stored_depts)


def enriched_user_logs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Every log row's student, course and department name (NULL when unknown)."""
    return enriched_logs(logs, departments)


# The notebook's reports, in the order it runs them, with the tables each reads.
NOTEBOOK_REPORTS = [
    ("avg_columns_preview", reports.avg_columns_preview, ("logs",)),
    ("department_count", reports.department_count, ("logs",)),
    ("courses_per_department", reports.courses_per_department, ("logs", "departments")),
    ("top_department_by_courses", reports.top_department_by_courses, ("logs", "departments")),
    ("shared_course_count", reports.shared_course_count, ("logs",)),
    ("shared_course_departments", reports.shared_course_departments, ("logs", "departments")),
    ("grade_distribution", reports.grade_distribution, ("logs",)),
    ("most_active_student", reports.most_active_student, ("logs",)),
    ("weekly_avg_events", reports.weekly_avg_events, ("logs",)),
    ("top_department_excellent", reports.top_department_excellent, ("logs", "departments")),
    ("top_department_failing", reports.top_department_failing, ("logs", "departments")),
    ("peak_week_by_funding", reports.peak_week_by_funding, ("logs",)),
    ("departments_per_course", reports.departments_per_course, ("logs",)),
    ("most_shared_course_avg_grade", reports.most_shared_course_avg_grade, ("logs",)),
]


def portal_report_notebook(
    spark: SparkSession,
    logs: DataFrame,
    departments: DataFrame,
    ws: Workspace,
    parallel: int = 4,
) -> DataFrame:
    """Run every notebook report and write each result to its own table.

    The reports are independent, so up to ``parallel`` of them are submitted
    at once from a small thread pool and Spark schedules their jobs side by
    side.  Each result is written by Spark straight to its table; only its
    row count comes back.  Returns one row per report, in notebook order:
    ``report``, ``n_rows`` and the ``table`` holding the result.
    """
    tables = {"logs": logs, "departments": departments}

    def run(item):
        name, report, needs = item
        result = report(*[tables[t] for t in needs])
        table = ws.table(f"report_{name}")
        stored = replace_table(result, table, ws.new_location(f"report_{name}"))
        return name, stored.count(), table

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        summary = list(pool.map(run, NOTEBOOK_REPORTS))
    return spark.createDataFrame(summary, "report string, n_rows long, table string")
