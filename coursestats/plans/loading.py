"""Loading the weekly CSV exports and the departments file, and keeping tables current.

The exports arrive as CSV text stored line by line (``export_lines``:
``file_name``, ``line_no``, ``exported_at``, ``line``).  A file is the unit
of acceptance: one bad line rejects the whole file.  Parsing is a set of
column expressions over the lines, so it runs in parallel over any number
and size of files; only a per-file status table (one row per file) is
materialised and shipped to every task to select the accepted rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.functions.numbers import decimal_comma_number, strict_int
from coursestats.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from coursestats.operators.tables import ConstraintViolation, add_column_if_absent, violations
from coursestats.schema import (
    AVG_COLUMNS,
    LOG_COLUMN_NAMES,
    TEXT_COLUMNS,
    USER_LOGS_COLUMNS,
)
from coursestats.sources.lines import parse_department_lines, parse_export_lines
from coursestats.workspace import cut_lineage, stored

log = logging.getLogger(__name__)

KEY_COLUMNS = ["courseid", "userid", "num_week"]

# Most row hashes that are shipped to every task; 8 bytes each, about 50 in a hash table.
REPEATED_HASH_LIMIT = 4_000_000


def stage_parsed_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch of export lines once, as a Parquet table in the shared checkpoint folder.

    Used where the same batch feeds both the per-file status and the rows,
    so the regular expressions run once per line.  A written table, unlike
    ``checkpoint()``, does not carry the parse's derived-column constraints
    into later plans.
    """
    return stored(parse_export_lines(lines).drop("line"))


def materialise_small(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    The result is stored in the session's checkpoint folder, so later jobs
    read it instead of recomputing it and a lost executor does not force the
    whole parse to run again.
    """
    return cut_lineage(df)


# ---------------------------------------------------------------- exports

def export_file_status(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per export file: data lines, bad lines, acceptance and weeks carried.

    ``weeks`` lists the distinct non-NULL weeks of the file's good lines.  A
    file with only a header has 0 data lines and is accepted.  ``parsed`` is
    the output of ``parse_export_lines`` over the same lines when the caller
    has already staged it.
    """
    files = lines.groupBy("file_name").agg(F.max("exported_at").alias("exported_at"))
    if parsed is None:
        parsed = parse_export_lines(lines.select("file_name", "line_no", "line"))
    good = F.col("reason").isNull()
    stats = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~good).alias("bad_lines"),
        F.min(F.when(good, F.col("num_week"))).alias("min_week"),
        F.max(F.when(good, F.col("num_week"))).alias("max_week"),
        F.array_sort(F.collect_set(F.when(good, F.col("num_week")))).alias("weeks"),
    )
    joined = files.join(stats, "file_name", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    return joined.select(
        "file_name",
        "exported_at",
        data_lines.alias("data_lines"),
        bad_lines.alias("bad_lines"),
        (bad_lines == 0).alias("accepted"),
        "min_week",
        "max_week",
        F.coalesce(F.col("weeks"), F.array().cast("array<int>")).alias("weeks"),
    )


def export_file_audit(lines: DataFrame) -> DataFrame:
    """Per export file: lines, bad lines, whether it is accepted, weeks carried."""
    return export_file_status(lines).drop("weeks")


def accepted_export_rows(
    lines: DataFrame, status: DataFrame | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """Typed rows of every data line of the accepted export files.

    Output: ``file_name``, ``line_no``, ``exported_at`` and the 22 activity
    columns.  ``parsed`` is the output of ``stage_parsed_lines`` over ``lines`` and
    ``status`` the per-file status table; what is omitted is made here, so that
    every line is parsed once.  Accepted
    files are selected with a broadcast semi-join when the status table is
    within the broadcast bound, so the lines are never shuffled.
    """
    if parsed is None:
        parsed = stage_parsed_lines(lines)
    if status is None:
        status = materialise_small(export_file_status(lines, parsed))
    good_files = status.where(F.col("accepted")).select("file_name")
    good_files = bounded_broadcast(good_files, BROADCAST_ROW_LIMIT)
    return parsed.join(good_files, "file_name", "left_semi").select(
        "file_name", "line_no", "exported_at", *LOG_COLUMN_NAMES
    )


def load_log_exports(
    lines: DataFrame, status: DataFrame | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """Export rows ready to load: ``file_name``, ``line_no`` and the 22 columns."""
    return accepted_export_rows(lines, status, parsed).drop("exported_at")


def rejected_files(status: DataFrame) -> DataFrame:
    """The rejected files of a status table, oldest export first."""
    return status.where(~F.col("accepted")).orderBy("exported_at", "file_name")


def report_rejected_files(status: DataFrame) -> int:
    """Log every rejected export file, one at a time, and return their number."""
    count = 0
    for row in rejected_files(status).select("file_name").toLocalIterator():
        log.warning("export file rejected: %s", row.file_name)
        count += 1
    return count


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line of the exports with the first reason it fails the load."""
    return (
        parse_export_lines(lines.select("file_name", "line_no", "line"))
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """The newest version of each (course, student, week) among typed export rows.

    Newest is the latest ``exported_at``, then the largest ``line_no``, then the last file name.  Rows
    with a NULL key part are left out.  ``max_by`` combines inside each task,
    so a key repeated in many files never gathers in one place.
    """
    payload = F.struct(*[F.col(c) for c in LOG_COLUMN_NAMES + ["file_name", "exported_at"]])
    order = F.struct("exported_at", "line_no", "file_name")
    keyed = rows.where(F.col("courseid").isNotNull() & F.col("userid").isNotNull()
                       & F.col("num_week").isNotNull())
    return (
        keyed.groupBy(*KEY_COLUMNS)
        .agg(F.max_by(payload, order).alias("_v"))
        .select(*[F.col(f"_v.{c}").alias(c) for c in LOG_COLUMN_NAMES + ["file_name",
                                                                          "exported_at"]])
    )


def latest_export_rows(lines: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """The newest accepted export row of every (course, student, week) key."""
    return latest_versions(accepted_export_rows(lines, status))


def merge_export_corrections(
    logs: DataFrame,
    lines: DataFrame,
    status: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """``logs`` with the exports upserted by (course, student, week).

    Every key that has an export version keeps exactly that version; keys
    without one keep all their rows; export rows with a NULL key part are
    appended.

    The export lines are parsed once into a staged table (or ``parsed`` is
    used when the caller staged them).  Exports carry a few recent weeks.  The weeks of the accepted files come
    from the small per-file status table, so log rows of other weeks pass
    through without a shuffle; only rows of touched weeks meet the versions
    in the keyed anti-join.
    """
    # Staged once: the parsed lines feed the file status, the versions, their
    # keys and the keyless rows, and the table is replaced only from staged input.
    if parsed is None:
        parsed = stage_parsed_lines(lines)
    if status is None:
        status = materialise_small(export_file_status(lines, parsed))
    rows = accepted_export_rows(lines, status, parsed)
    versions = latest_versions(rows)
    touched = bounded_broadcast(
        status.where(F.col("accepted"))
        .select(F.explode("weeks").alias("num_week"))
        .distinct()
    )
    logs = logs.select(*LOG_COLUMN_NAMES)
    untouched = logs.join(touched, "num_week", "left_anti").select(*LOG_COLUMN_NAMES)
    kept = (
        logs.join(touched, "num_week", "left_semi")
        .join(versions.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select(*LOG_COLUMN_NAMES)
    )
    keyless = rows.where(
        F.col("courseid").isNull() | F.col("userid").isNull() | F.col("num_week").isNull()
    ).select(*LOG_COLUMN_NAMES)
    return (untouched.unionByName(kept).unionByName(versions.select(*LOG_COLUMN_NAMES))
            .unionByName(keyless))


def late_export_rows(
    lines: DataFrame, year: int = 2026, grace_days: int = 7, status: DataFrame | None = None
) -> DataFrame:
    """Accepted export rows whose file was exported ``grace_days`` or more after the week was due.

    The due time of ISO week w is 00:00 on the Monday after the week ends.
    Because it falls on midnight, the whole days from the due time to the
    export are the calendar days between the due date and the export date.
    Days are counted in 64 bits, so any week number that parses is judged.
    """
    rows = accepted_export_rows(lines, status).where(F.col("num_week").isNotNull())
    first_monday = F.lit(dt.date.fromisocalendar(year, 1, 1))
    days = F.datediff(F.to_date(F.col("exported_at")), first_monday) - 7 * F.col("num_week").cast("long")
    return rows.where(days >= grace_days).select(
        "file_name", "line_no", "num_week", "exported_at", days.cast("int").alias("days_late"))


def export_reconciliation(
    logs: DataFrame, lines: DataFrame, status: DataFrame | None = None
) -> DataFrame:
    """Per week carried by the accepted exports: keys in the logs, in the exports, or both.

    Keys are (course, student, week) with all parts non-NULL, counted once.
    Only weeks that the accepted export files carry are compared (taken from
    the small per-file status table), so log rows of other weeks are pruned
    before the shuffle.  Output: ``num_week``, ``log_keys``, ``export_keys``,
    ``in_both``, ``only_in_logs`` and ``only_in_exports``.
    """
    parsed = stage_parsed_lines(lines)
    if status is None:
        status = materialise_small(export_file_status(lines, parsed))
    weeks = bounded_broadcast(
        status.where(F.col("accepted")).select(F.explode("weeks").alias("num_week")).distinct())
    keyed = F.col("courseid").isNotNull() & F.col("userid").isNotNull()
    log_keys = (logs.where(keyed).join(weeks, "num_week", "left_semi")
                .select(*KEY_COLUMNS).distinct().withColumn("_in_logs", F.lit(True)))
    export_keys = (accepted_export_rows(lines, status, parsed).where(keyed & F.col("num_week").isNotNull())
                   .select(*KEY_COLUMNS).distinct().withColumn("_in_exports", F.lit(True)))
    both = log_keys.join(export_keys, KEY_COLUMNS, "full_outer")
    in_logs = F.coalesce(F.col("_in_logs"), F.lit(False))
    in_exports = F.coalesce(F.col("_in_exports"), F.lit(False))
    return both.groupBy("num_week").agg(
        F.count_if(in_logs).alias("log_keys"),
        F.count_if(in_exports).alias("export_keys"),
        F.count_if(in_logs & in_exports).alias("in_both"),
        F.count_if(in_logs & ~in_exports).alias("only_in_logs"),
        F.count_if(~in_logs & in_exports).alias("only_in_exports"),
    )


# ---------------------------------------------------------------- cleaning the logs

def add_depart_id(logs: DataFrame) -> DataFrame:
    """The logs with ``depart_id``, ``depart`` read strictly as an integer.

    Text that is not an integer in the 32-bit range fails the job.  A table
    that already has ``depart_id`` is returned unchanged.
    """
    return add_column_if_absent(logs, "depart_id", strict_int("depart", "department code"))


def normalize_avg_columns(logs: DataFrame) -> DataFrame:
    """The logs with the five ``*_avg`` columns turned from decimal-comma text into doubles.

    Unparsable text fails the job.  Columns that are already numeric are
    only cast, so running it twice changes nothing.
    """
    out = []
    types = dict(logs.dtypes)
    for c in logs.columns:
        if c in AVG_COLUMNS:
            col = (decimal_comma_number(c, c) if types[c] == "string"
                   else F.col(c).cast("double"))
            out.append(col.alias(c))
        else:
            out.append(F.col(c))
    return logs.select(*out)


def dedupe_user_logs(logs: DataFrame, max_repeated: int = REPEATED_HASH_LIMIT) -> DataFrame:
    """Each distinct row once, comparing all 22 columns exactly, NULL equal to NULL.

    Equal rows have equal hashes, so a row whose hash occurs once stays where it is and only
    the others are compared.  With more than ``max_repeated`` repeated hashes all are.
    """
    rows = logs.select(*LOG_COLUMN_NAMES)
    row_hash = F.xxhash64(*LOG_COLUMN_NAMES).alias("row_hash")
    repeated = materialise_small(
        rows.select(row_hash).groupBy("row_hash").count().where("count > 1").select("row_hash"))
    if repeated.count() > max_repeated:
        return rows.distinct()
    hashed, repeated = rows.select("*", row_hash), F.broadcast(repeated)
    single = hashed.join(repeated, "row_hash", "left_anti").select(*LOG_COLUMN_NAMES)
    return single.unionByName(
        hashed.join(repeated, "row_hash", "left_semi").select(*LOG_COLUMN_NAMES).distinct())


def constraint_violations(departments: DataFrame, logs: DataFrame) -> DataFrame:
    """Rows breaking the load constraints of both tables, one row per rule and column."""
    dept = violations(departments, "departments", key="id", not_null=["department_name"],
                      max_length=["department_name"])
    text = violations(logs, "user_logs", max_length=TEXT_COLUMNS)
    return dept.unionByName(text)


# ---------------------------------------------------------------- departments file

def departments_from_lines(department_lines: DataFrame) -> DataFrame:
    """The departments CSV file parsed and validated; raises when it cannot replace the table.

    Fails on a line without exactly two fields, a non-integer, NULL or
    repeated id, or a NULL or over-long name.  Only the counts of broken
    rules reach the driver.
    """
    parsed = parse_department_lines(department_lines)
    bad = parsed.agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.first(F.when(F.col("reason").isNotNull(),
                       F.concat_ws(":", "file_name", F.col("line_no").cast("string"),
                                   "reason")), ignorenulls=True).alias("example"),
    ).collect()[0]
    if bad.bad_lines:
        raise ConstraintViolation(
            f"departments file rejected: {bad.bad_lines} bad lines, e.g. {bad.example}")
    dup = parsed.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ConstraintViolation(f"departments file rejected: id {dup[0].id} repeated")
    return parsed.select("id", "department_name")


# ---------------------------------------------------------------- result SQL
# The same results stated in SQL over views named after the stored tables.

def export_parse_sql() -> str:
    """CTEs ``parsed`` (one row per data line, typed, with its reason) and ``accepted``."""
    field = r'(?:[^,"]|"(?:[^"]|"")*")*'
    unquote = ("CASE WHEN x = '' THEN NULL ELSE regexp_replace(regexp_replace(x, "
               "'\"((?:[^\"]|\"\")*)\"', '\\1', 'g'), '\"\"', '\"', 'g') END")
    picks = ",\n    ".join(f"v[{i + 1}] AS t_{c}" for i, c in enumerate(LOG_COLUMN_NAMES))
    ints = [c for c, k in zip(LOG_COLUMN_NAMES, _KINDS) if k == "int"]
    texts = [c for c, k in zip(LOG_COLUMN_NAMES, _KINDS) if k == "string"]
    bad_int = " OR ".join(
        f"(t_{c} IS NOT NULL AND NOT (regexp_full_match(t_{c}, ' *[+-]?[0-9]+') "
        f"AND TRY_CAST(t_{c} AS INTEGER) IS NOT NULL))" for c in ints)
    too_long = " OR ".join(f"coalesce(length(t_{c}) > 255, false)" for c in texts)
    typed = ", ".join(
        f"TRY_CAST(t_{c} AS INTEGER) AS {c}" if c in ints else f"t_{c} AS {c}"
        for c in LOG_COLUMN_NAMES)
    return f"""
d AS (
  SELECT file_name, line_no, exported_at, line,
         (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_q
  FROM export_lines WHERE line_no <> 1 AND line <> ''
), s AS (
  SELECT *, CASE WHEN NOT open_q THEN
    [{unquote} FOR x IN regexp_extract_all(',' || line, ',({field})', 1)] END AS v
  FROM d
), p AS (
  SELECT file_name, line_no, exported_at, line, open_q, len(v) AS n,
    {picks}
  FROM s
), parsed AS (
  SELECT file_name, line_no, exported_at, line,
    CASE WHEN open_q THEN 'open_quote' WHEN n <> 22 THEN 'field_count'
         WHEN {bad_int} THEN 'bad_integer'
         WHEN {too_long} THEN 'too_long' END AS reason,
    {typed}
  FROM p
), accepted AS (
  SELECT * FROM parsed
  WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE reason IS NOT NULL)
)"""


_KINDS = [k for _, k in USER_LOGS_COLUMNS]
_COLS = ", ".join(LOG_COLUMN_NAMES)

LOAD_LOG_EXPORTS_SQL = f"""WITH {export_parse_sql()}
SELECT file_name, line_no, {_COLS} FROM accepted
"""

QUARANTINE_EXPORT_LINES_SQL = f"""WITH {export_parse_sql()}
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

EXPORT_FILE_AUDIT_SQL = f"""WITH {export_parse_sql()},
files AS (SELECT file_name, max(exported_at) AS exported_at FROM export_lines GROUP BY 1),
stats AS (SELECT file_name, count(*) AS data_lines,
                 count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
                 min(num_week) FILTER (WHERE reason IS NULL) AS min_week,
                 max(num_week) FILTER (WHERE reason IS NULL) AS max_week
          FROM parsed GROUP BY 1)
SELECT f.file_name, f.exported_at, coalesce(s.data_lines, 0)::BIGINT AS data_lines,
       coalesce(s.bad_lines, 0)::BIGINT AS bad_lines, coalesce(s.bad_lines, 0) = 0 AS accepted,
       s.min_week, s.max_week
FROM files f LEFT JOIN stats s USING (file_name)
"""

LATEST_EXPORT_ROWS_SQL = f"""WITH {export_parse_sql()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY courseid, userid, num_week
                                        ORDER BY exported_at DESC, line_no DESC, file_name DESC) AS rn
           FROM accepted
           WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL)
SELECT {_COLS}, file_name, exported_at FROM ranked WHERE rn = 1
"""

LATE_EXPORT_ROWS_SQL = f"""WITH {export_parse_sql()}
SELECT file_name, line_no, num_week, exported_at, days_late FROM (
  SELECT file_name, line_no, num_week, exported_at,
         date_diff('day', DATE '2025-12-29' + INTERVAL (7 * num_week) DAY,
                   CAST(exported_at AS DATE))::INTEGER AS days_late
  FROM accepted WHERE num_week IS NOT NULL) t
WHERE days_late >= 7
"""

MERGE_EXPORT_CORRECTIONS_SQL = f"""WITH {export_parse_sql()},
ranked AS (SELECT *, row_number() OVER (PARTITION BY courseid, userid, num_week
                                        ORDER BY exported_at DESC, line_no DESC, file_name DESC) AS rn
           FROM accepted
           WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL),
versions AS (SELECT * FROM ranked WHERE rn = 1)
SELECT {_COLS} FROM user_logs u
WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.courseid = u.courseid
                  AND v.userid = u.userid AND v.num_week = u.num_week)
UNION ALL SELECT {_COLS} FROM versions
UNION ALL SELECT {_COLS} FROM accepted
  WHERE courseid IS NULL OR userid IS NULL OR num_week IS NULL
"""

INCREMENTAL_EXPORT_LOAD_SQL = LOAD_LOG_EXPORTS_SQL

_DEPT_PARSE_SQL = r"""
dl AS (SELECT file_name, line_no, line,
             (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_q
      FROM department_lines WHERE line_no <> 1 AND line <> ''),
ds AS (SELECT *, CASE WHEN NOT open_q THEN
        [CASE WHEN x = '' THEN NULL ELSE regexp_replace(regexp_replace(x,
           '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"', 'g') END
         FOR x IN regexp_extract_all(',' || line, ',((?:[^,"]|"(?:[^"]|"")*")*)', 1)] END AS v
      FROM dl)"""

RELOAD_DEPARTMENTS_SQL = f"""WITH {_DEPT_PARSE_SQL}
SELECT CAST(v[1] AS BIGINT) AS id, v[2] AS department_name FROM ds
"""

INITIAL_PORTAL_LOAD_SQL = f"""WITH {export_parse_sql()}, {_DEPT_PARSE_SQL}
SELECT 'Departments loaded:' AS info, count(*)::BIGINT AS n_rows FROM ds
UNION ALL
SELECT 'User logs updated:', count(TRY_CAST(depart AS INTEGER))::BIGINT FROM accepted
"""

# Rows, students and courses of each department name over all accepted exports.
EXPORTS_BY_DEPARTMENT_SQL = f"""WITH {export_parse_sql()}, {_DEPT_PARSE_SQL}
SELECT v[2] AS department_name, count(*)::BIGINT AS n_rows,
       count(DISTINCT userid)::BIGINT AS students, count(DISTINCT courseid)::BIGINT AS courses
FROM accepted LEFT JOIN ds ON TRY_CAST(depart AS INTEGER) = CAST(v[1] AS BIGINT)
GROUP BY v[2]
"""

ADD_DEPART_ID_SQL = f"""
SELECT {_COLS}, CAST(depart AS INTEGER) AS depart_id FROM user_logs
"""

NORMALIZE_AVG_COLUMNS_SQL = "SELECT " + ", ".join(
    f"CAST(replace(trim({c}), ',', '.') AS DOUBLE) AS {c}" if c in AVG_COLUMNS else c
    for c in LOG_COLUMN_NAMES) + " FROM user_logs\n"

DEDUPE_USER_LOGS_SQL = f"SELECT DISTINCT {_COLS} FROM user_logs\n"

ENRICHED_USER_LOGS_SQL = """
SELECT l.userid, l.courseid, d.department_name
FROM user_logs l LEFT JOIN departments d ON TRY_CAST(l.depart AS INTEGER) = d.id
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'departments' AS table_name, 'null_key' AS rule, 'id' AS column_name,
       count(*) FILTER (WHERE id IS NULL)::BIGINT AS n_rows FROM departments
UNION ALL SELECT 'departments', 'duplicate_key', 'id', coalesce(sum(c), 0)::BIGINT
  FROM (SELECT count(*) AS c FROM departments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'departments', 'null_value', 'department_name',
  count(*) FILTER (WHERE department_name IS NULL)::BIGINT FROM departments
UNION ALL SELECT 'departments', 'too_long', 'department_name',
  count(*) FILTER (WHERE length(department_name) > 255)::BIGINT FROM departments
""" + "".join(
    f"UNION ALL SELECT 'user_logs', 'too_long', '{c}', "
    f"count(*) FILTER (WHERE length(CAST({c} AS VARCHAR)) > 255)::BIGINT FROM user_logs\n"
    for c in TEXT_COLUMNS)

EXPORT_RECONCILIATION_SQL = f"""WITH {export_parse_sql()},
weeks AS (SELECT DISTINCT num_week FROM accepted WHERE num_week IS NOT NULL),
lk AS (SELECT DISTINCT courseid, userid, num_week FROM user_logs
       WHERE courseid IS NOT NULL AND userid IS NOT NULL
         AND num_week IN (SELECT num_week FROM weeks)),
ek AS (SELECT DISTINCT courseid, userid, num_week FROM accepted
       WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL),
j AS (SELECT coalesce(lk.num_week, ek.num_week) AS num_week,
             lk.courseid IS NOT NULL AS in_logs, ek.courseid IS NOT NULL AS in_exports
      FROM lk FULL OUTER JOIN ek USING (courseid, userid, num_week))
SELECT num_week, count(*) FILTER (WHERE in_logs)::BIGINT AS log_keys,
       count(*) FILTER (WHERE in_exports)::BIGINT AS export_keys,
       count(*) FILTER (WHERE in_logs AND in_exports)::BIGINT AS in_both,
       count(*) FILTER (WHERE in_logs AND NOT in_exports)::BIGINT AS only_in_logs,
       count(*) FILTER (WHERE in_exports AND NOT in_logs)::BIGINT AS only_in_exports
FROM j GROUP BY num_week
"""
