"""Every exported version of a student's week, and reports as they stood at a past time.

Corrections arrive as later exports of the same course, student and week.  The history
keeps each version with the time it was valid, so a report can be repeated for any past
moment without looking at the export files again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.operators.joins import with_department
from coursestats.plans.loading import KEY_COLUMNS, accepted_export_rows, export_parse_sql
from coursestats.schema import LOG_COLUMN_NAMES

# The reporting times of the semester: Tuesdays at midnight.
REPORT_TIMES = [dt.datetime(2026, 5, 12) + dt.timedelta(weeks=i) for i in range(8)]


def export_revisions(rows: DataFrame) -> DataFrame:
    """The versions of every (course, student, week) among typed export ``rows``, with their validity.

    ``rows`` has the 22 activity columns, ``exported_at``, ``line_no`` and ``file_name``;
    rows with a NULL key part are left out.  Of a key's rows exported at the same time the
    one on the last line counts, then that of the last file name.  A row that equals the
    one before it in every column (NULL equal to NULL) is a re-export and starts nothing;
    one that returns to older values does start a revision.  ``valid_to`` is NULL for the
    revision that still holds.

    Re-exports are combined before the shuffle; the window then sees one row per key and
    export time.
    """
    exported = (
        rows.where(" AND ".join(f"{c} IS NOT NULL" for c in KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS, "exported_at")
        .agg(F.max_by(F.struct(*LOG_COLUMN_NAMES), F.struct("line_no", "file_name")).alias("version")))
    in_time = Window.partitionBy(*KEY_COLUMNS).orderBy("exported_at")
    before = F.lag("version").over(in_time)
    return (
        exported.withColumn("starts", before.isNull() | ~F.col("version").eqNullSafe(before))
        .where("starts")
        .select("version.*",
                F.row_number().over(in_time).alias("revision"),
                F.col("exported_at").alias("valid_from"),
                F.lead("exported_at").over(in_time).alias("valid_to")))


def export_revision_history(lines: DataFrame) -> DataFrame:
    """The revisions of every key in the accepted export files, given line by line."""
    return export_revisions(accepted_export_rows(lines))


def rows_as_of(history: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """The activity rows that held at each of ``times``, with the time in ``as_of``.

    Each revision looks up the times within its own validity, so the history is neither
    joined nor shuffled.  A key without an export by then has no row.
    """
    asked = F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in times])
    valid = F.filter(asked, lambda t: (t >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return history.select(F.explode(valid).alias("as_of"), *LOG_COLUMN_NAMES)


def weekly_report_as_of(
    history: DataFrame, departments: DataFrame, times: Sequence[dt.datetime] = REPORT_TIMES
) -> DataFrame:
    """Rows, active students and events per department and week, as known at each of ``times``.

    Equals the same report over only the files exported by then.  Rows of unknown
    departments drop out, and departments of one name are counted together.
    """
    return (
        with_department(rows_as_of(history, times), departments)
        .groupBy("as_of", "department_name", "num_week")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct("userid").alias("active_students"),
             F.sum("s_all").alias("total_events")))


_COLS = ", ".join(LOG_COLUMN_NAMES)
_KEY = ", ".join(KEY_COLUMNS)

# Revisions are found by comparing each version with the one before, column by column.
EXPORT_REVISION_HISTORY_SQL = f"""WITH {export_parse_sql()},
numbered AS (SELECT *, row_number() OVER (PARTITION BY {_KEY}, exported_at
                                          ORDER BY line_no DESC, file_name DESC) AS rn
             FROM accepted
             WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL),
compared AS (SELECT *, row_number() OVER w = 1 OR
               {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in LOG_COLUMN_NAMES)} AS starts
             FROM numbered WHERE rn = 1
             WINDOW w AS (PARTITION BY {_KEY} ORDER BY exported_at))
SELECT {_COLS}, (row_number() OVER w)::INTEGER AS revision, exported_at AS valid_from,
       lead(exported_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY {_KEY} ORDER BY exported_at)
"""

# Repeats the report from the export files that existed at each time.
WEEKLY_REPORT_AS_OF_SQL = f"""WITH {export_parse_sql()},
times AS (SELECT unnest(generate_series(TIMESTAMP '2026-05-12', TIMESTAMP '2026-06-30', INTERVAL 7 DAY)) AS as_of),
known AS (SELECT as_of, a.*, row_number() OVER (PARTITION BY as_of, {_KEY}
            ORDER BY exported_at DESC, line_no DESC, file_name DESC) AS rn
          FROM times JOIN accepted a ON a.exported_at <= as_of
          WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL)
SELECT as_of, department_name, num_week, count(*)::BIGINT AS n_rows,
       count(DISTINCT userid)::BIGINT AS active_students, sum(s_all)::BIGINT AS total_events
FROM known k JOIN departments d ON TRY_CAST(k.depart AS INTEGER) = d.id
WHERE rn = 1 GROUP BY ALL
"""
