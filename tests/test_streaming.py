"""Streaming jobs: the final table equals the batch answer, also across a restart.

The stream sources here are folders of Parquet files written by the test
from the stored tables; files are added in two steps to stop and restart
the stream on the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import sf_dir
from compare import assert_same_rows, spark_rows
from coursestats.plans import activity, loading
from coursestats.streaming import department_activity, exports
from coursestats.streaming.batches import create_batch_table, store_batch
from coursestats.workspace import Workspace


def _write_groups(df, column, folder, groups):
    for i, g in enumerate(groups):
        df.where(F.col(column) == g).drop(column).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:04d}"))
        os.utime(folder, None)


def test_export_ingest_restart_equals_batch(spark):
    data = sf_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(data, "export_lines.parquet"))
    files = [r.file_name for r in lines.groupBy("file_name").agg(F.max("exported_at").alias("t"))
             .orderBy("t", "file_name").collect()]
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-stream-"))
    source = os.path.join(ws.path, "source")
    os.makedirs(source)
    table, ckpt = ws.table("versions"), os.path.join(ws.path, "ckpt")
    half = len(files) // 2
    tagged = lines.withColumn("_g", F.col("file_name"))
    for step, chunk in enumerate((files[:half], files[half:])):
        _write_groups(tagged, "_g", os.path.join(source, f"step{step}"), chunk)
        stream = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 2)
                  .option("recursiveFileLookup", "true").parquet(source))
        exports.start_export_ingest(spark, stream, ws, table, ckpt).awaitTermination()
    got = spark_rows(exports.newest_versions(spark, table))
    want = spark_rows(loading.latest_export_rows(lines))
    assert_same_rows(got, want)


def test_weekly_department_activity_restart_equals_batch(spark):
    data = sf_dir("sf0.001")
    logs = spark.read.parquet(os.path.join(data, "user_logs.parquet"))
    depts = spark.read.parquet(os.path.join(data, "departments.parquet"))
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-stream-"))
    source = os.path.join(ws.path, "source")
    os.makedirs(source)
    table, ckpt = ws.table("student_weeks"), os.path.join(ws.path, "ckpt")
    tagged = logs.withColumn("_g", F.pmod(F.monotonically_increasing_id(), F.lit(4)))
    for step, groups in enumerate(([0, 1], [2, 3])):
        _write_groups(tagged, "_g", os.path.join(source, f"step{step}"), groups)
        stream = (spark.readStream.schema(logs.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(source))
        department_activity.start_weekly_department_activity(
            spark, stream, depts, ws, table, ckpt).awaitTermination()
    got = spark_rows(department_activity.weekly_department_activity(spark, table))
    want = spark_rows(activity.weekly_activity_by_department(logs, depts))
    assert_same_rows(got, want)


def test_replayed_export_batch_changes_nothing(spark):
    data = sf_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(data, "export_lines.parquet"))
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-replay-"))
    table = ws.table("versions")
    create_batch_table(spark, table, exports.versions_schema(), ws.new_location("versions"))
    exports.store_export_batch(lines, table, 0, ws)
    once = sorted((tuple(r) for r in spark.table(table).collect()), key=str)
    exports.store_export_batch(lines, table, 0, ws)
    twice = sorted((tuple(r) for r in spark.table(table).collect()), key=str)
    assert once == twice


def test_replayed_activity_batch_changes_nothing(spark):
    data = sf_dir("sf0.001")
    logs = spark.read.parquet(os.path.join(data, "user_logs.parquet"))
    depts = spark.read.parquet(os.path.join(data, "departments.parquet"))
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-replay-"))
    table = ws.table("student_weeks")
    create_batch_table(spark, table, department_activity.STUDENT_WEEKS_SCHEMA,
                       ws.new_location("student_weeks"))
    batch = department_activity.student_week_aggregates(logs, depts)
    for _ in range(2):
        store_batch(batch, table, 0, department_activity.newest_aggregates,
                    ws.new_location("student_weeks"))
    got = spark_rows(department_activity.weekly_department_activity(spark, table))
    assert_same_rows(got, spark_rows(activity.weekly_activity_by_department(logs, depts)))


def test_batches_leave_earlier_files_alone_until_compacted(spark):
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="coursestats-batches-"))
    table = ws.table("student_weeks")
    create_batch_table(spark, table, department_activity.STUDENT_WEEKS_SCHEMA, ws.new_location("t"))

    def store(batch_id, *rows):
        store_batch(spark.createDataFrame(rows, department_activity.STUDENT_WEEKS_SCHEMA), table, batch_id,
                    department_activity.newest_aggregates, ws.new_location("t"), compact_every=3)

    def newest():
        return sorted(tuple(r) for r in department_activity.newest_aggregates(spark.table(table)).collect())

    store(0, ("A", 1, 7, 1, 10), ("A", 1, 8, 1, 5))
    files = set(spark.table(table).inputFiles())
    store(1, ("A", 1, 7, 2, 12))
    assert files < set(spark.table(table).inputFiles())
    want = [("A", 1, 7, 2, 12), ("A", 1, 8, 3, 9), ("B", 2, 7, 1, 1)]
    for _ in range(2):  # the replay starts after the earlier partitions have gone
        store(2, ("A", 1, 8, 3, 9), ("B", 2, 7, 1, 1))
        assert newest() == want and spark.table(table).count() == 3
    store(3, ("B", 2, 7, 2, 4))
    assert newest() == [*want[:2], ("B", 2, 7, 2, 4)]
