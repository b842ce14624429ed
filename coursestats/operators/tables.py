"""Table maintenance: create, append, replace, add a column, check constraints.

Tables are Parquet tables in the session catalog.  Appends add files and
never rewrite existing ones.  Replacing a table writes the new rows to a new
folder first and then points the table at it, so readers see either the old
or the new version and a failed write leaves the old one in place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursestats.schema import MAX_TEXT_LENGTH


# Most partition values for which a writing task keeps a file open at once.
OPEN_PARTITION_FILES = 64


class ConstraintViolation(ValueError):
    """Raised when rows break a load constraint; the message lists the counts."""


def create_table_if_absent(
    spark: SparkSession, name: str, schema: T.StructType, location: str
) -> None:
    """Create an empty Parquet table ``name`` at ``location`` unless it exists."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def append_table(df: DataFrame, name: str, location: str) -> None:
    """Append ``df`` to table ``name``, creating it with ``df``'s schema if absent.

    Columns bind by name to the table's column order; existing files are
    never touched.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, name, df.schema, location)
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name)


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Make ``df`` the contents of table ``name`` and return the table.

    The rows are written to the new folder ``location`` first; only when that
    write has succeeded is the table created or pointed at it.  Reading and
    replacing the same table in one job is therefore safe.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def add_column_if_absent(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name`` set to ``value``, unless a column of that name exists.

    Names compare case-insensitively, as in the catalog.
    """
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, value)


def violations(
    df: DataFrame,
    table_name: str,
    key: str | None = None,
    not_null: Sequence[str] = (),
    max_length: Sequence[str] = (),
    limit: int = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Rows breaking each constraint: (table_name, rule, column_name, n_rows), always present.

    Rules: ``null_key`` and ``duplicate_key`` on ``key`` (every row of a
    repeated key counts), ``null_value`` on each ``not_null`` column and
    ``too_long`` on each ``max_length`` column (over ``limit`` code points of
    its text form).
    One pass counts the row rules; repeated keys take one aggregation whose
    output is one row per repeated key.
    """
    checks: list[tuple[str, str, object]] = []
    if key is not None:
        checks.append(("null_key", key, F.count_if(F.col(key).isNull())))
    for c in not_null:
        checks.append(("null_value", c, F.count_if(F.col(c).isNull())))
    for c in max_length:
        checks.append(("too_long", c, F.count_if(F.length(F.col(c).cast("string")) > limit)))
    counts = df.agg(*[agg.alias(f"_c{i}") for i, (_, _, agg) in enumerate(checks)]) if checks else None
    rows = []
    if counts is not None:
        rows.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("n_rows"))
            for i, (rule, col, _) in enumerate(checks)
        ]))))
    if key is not None:
        dup = (
            df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    F.lit(key).alias("column_name"), "n_rows")
        )
        rows.append(dup)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame) -> None:
    """Raise ``ConstraintViolation`` when any count of a violations report is above 0.

    Only the broken rules (at most a few rows) reach the driver.
    """
    broken = report.where(F.col("n_rows") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.n_rows}" for r in broken)
        raise ConstraintViolation(f"load stopped, constraints broken: {detail}")


def create_partitioned_table_if_absent(
    spark: SparkSession, name: str, schema: T.StructType, partition_col: str, location: str
) -> None:
    """Create an empty Parquet table partitioned by ``partition_col`` unless it exists."""
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`) "
        f"LOCATION '{location}'"
    )


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes keep one file open per partition value instead of sorting their rows first.

    A task that meets more than ``OPEN_PARTITION_FILES`` values sorts its remaining rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITION_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def upsert_partitions(
    updates: DataFrame,
    table: str,
    partition_col: str,
    merge,
    location: str,
) -> list:
    """Merge ``updates`` into the partitions of ``table`` they touch, one version per partition.

    ``merge(current, updates)`` returns the new rows of the touched
    partitions from their current rows and the updates.  The merged rows are
    written to the new folder ``location`` and each touched partition is then
    pointed at its new subfolder; partitions not touched are not read or
    written.  With a merge that gives the same result when applied twice, a
    replay after a failure is harmless.  Returns the touched partition values.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return touched
    current = spark.table(table).where(F.col(partition_col).isin(touched))
    merged = merge(current, updates)
    columns = spark.table(table).columns
    with unsorted_partition_writes(spark):
        merged.select(*columns).write.partitionBy(partition_col).mode("errorifexists").parquet(location)
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def spec(value) -> str:
        return f"`{partition_col}` = {value!r}" if isinstance(value, str) else (
            f"`{partition_col}` = {value}")

    def path(value) -> str:
        return f"{location.rstrip('/')}/{partition_col}={value}"

    new = [v for v in touched if f"{partition_col}={v}" not in existing]
    if new:
        specs = " ".join(f"PARTITION ({spec(v)}) LOCATION '{path(v)}'" for v in new)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    for value in touched:
        if value not in new:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec(value)}) SET LOCATION '{path(value)}'")
    spark.catalog.refreshTable(table)
    return touched
