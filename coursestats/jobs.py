"""Entry points: one function per job, taking a Spark session and a data folder.

``data_dir`` holds the stored tables (``user_logs``, ``departments``,
``export_lines``, ``department_lines``) as Parquet.  Each function reads what
it needs and returns the job's result as a DataFrame; jobs that maintain
tables also write them, into a fresh folder under the session's checkpoint
folder (see ``coursestats.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursestats.operators.tables import replace_table
from coursestats.plans import (
    activity, approximate, enrollments, graphs, history, loading, models, pipelines, reports, rollup,
    week_spans,
)
from coursestats.sources.tables import read_table, table_path
from coursestats.workspace import Workspace


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_logs")


def _depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _department_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "department_lines")


def _store(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Write a result as table ``name`` of the workspace and return the table."""
    return replace_table(df, ws.table(name), ws.new_location(name))


def _register(spark: SparkSession, ws: Workspace, data_dir: str, name: str) -> str:
    """Register a stored table in the workspace catalog without copying it."""
    table = ws.table(name)
    spark.catalog.createTable(table, path=table_path(data_dir, name), source="parquet")
    return table


# ---------------------------------------------------------------- notebook reports

def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments loaded and log rows with a department key."""
    return reports.load_audit(_logs(spark, data_dir), _depts(spark, data_dir))


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the enriched view."""
    return reports.enriched_preview(_logs(spark, data_dir), _depts(spark, data_dir))


def average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the decimal-comma ``s_all_avg`` column."""
    return reports.average_activity(_logs(spark, data_dir))


def avg_columns_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the five mean columns as numbers."""
    return reports.avg_columns_preview(_logs(spark, data_dir))


def department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department codes in the logs."""
    return reports.department_count(_logs(spark, data_dir))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct courses per department name."""
    return reports.courses_per_department(_logs(spark, data_dir), _depts(spark, data_dir))


def top_department_by_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department with the most courses."""
    return reports.top_department_by_courses(_logs(spark, data_dir), _depts(spark, data_dir))


def shared_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses carrying more than one department key."""
    return reports.shared_course_count(_logs(spark, data_dir))


def shared_course_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department names of courses taught across departments."""
    return reports.shared_course_departments(_logs(spark, data_dir), _depts(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students per grade."""
    return reports.grade_distribution(_logs(spark, data_dir))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student with the most events."""
    return reports.most_active_student(_logs(spark, data_dir))


def weekly_avg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per row in each week."""
    return reports.weekly_avg_events(_logs(spark, data_dir))


def top_department_excellent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department with the most excellent students."""
    return reports.top_department_excellent(_logs(spark, data_dir), _depts(spark, data_dir))


def top_department_failing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department with the most failing students."""
    return reports.top_department_failing(_logs(spark, data_dir), _depts(spark, data_dir))


def peak_week_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity per funding type in the peak week."""
    return reports.peak_week_by_funding(_logs(spark, data_dir))


def departments_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department codes per course."""
    return reports.departments_per_course(_logs(spark, data_dir))


def most_shared_course_avg_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean grade in the course spanning the most departments."""
    return reports.most_shared_course_avg_grade(_logs(spark, data_dir))


# ---------------------------------------------------------------- activity analytics

def weekly_activity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows, active students and events per department."""
    return activity.weekly_activity_by_department(_logs(spark, data_dir), _depts(spark, data_dir))


def department_course_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students of each department in each course."""
    return activity.department_course_students(_logs(spark, data_dir), _depts(spark, data_dir))


def grade_distribution_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students per department and grade."""
    return activity.grade_distribution_by_department(
        _logs(spark, data_dir), _depts(spark, data_dir))


def top_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most active students of each department."""
    return activity.top_students_per_department(_logs(spark, data_dir), _depts(spark, data_dir))


def department_peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with the most events per department."""
    return activity.department_peak_week(_logs(spark, data_dir), _depts(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by department and course with subtotals and a grand total."""
    return activity.activity_rollup(_logs(spark, data_dir), _depts(spark, data_dir))


def course_department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each course's students per department."""
    return activity.course_department_share(_logs(spark, data_dir), _depts(spark, data_dir))


def orphan_department_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department codes that match no department."""
    return activity.orphan_department_codes(_logs(spark, data_dir), _depts(spark, data_dir))


def course_weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals and students per course and week."""
    return activity.course_weekly_engagement(_logs(spark, data_dir))


def peak_week_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with the most events per course."""
    return activity.peak_week_per_course(_logs(spark, data_dir))


def top_courses_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten courses with the most events."""
    return activity.top_courses_by_activity(_logs(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and week, events and the change from the week before."""
    return activity.week_over_week_change(_logs(spark, data_dir))


def assessment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last assessment date per course."""
    return activity.assessment_dates(_logs(spark, data_dir))


def student_course_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semester totals per student and course."""
    return activity.student_course_totals(_logs(spark, data_dir))


def inactive_student_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-course pairs without events."""
    return activity.inactive_student_courses(_logs(spark, data_dir))


def cumulative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running event totals per student and course."""
    return activity.cumulative_activity(_logs(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks missing inside each student's span in a course."""
    return activity.missing_weeks(_logs(spark, data_dir))


def student_department_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose department code changes."""
    return activity.student_department_changes(_logs(spark, data_dir))


def grade_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students per funding type and grade."""
    return activity.grade_by_funding(_logs(spark, data_dir))


def mean_activity_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events and submissions per grade."""
    return activity.mean_activity_by_grade(_logs(spark, data_dir))


def ungraded_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-course pairs without a valid grade."""
    return activity.ungraded_enrollments(_logs(spark, data_dir))


def weekly_funding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per funding type in every week."""
    return activity.weekly_funding_activity(_logs(spark, data_dir))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course, student and week keys with more than one row."""
    return activity.grain_violations(_logs(spark, data_dir))


def decimal_comma_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text forms of the five mean columns."""
    return activity.decimal_comma_audit(_logs(spark, data_dir))


# ---------------------------------------------------------------- loading and table upkeep

def load_log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted export files; rejected files are logged."""
    lines = _export_lines(spark, data_dir)
    parsed = loading.stage_parsed_lines(lines)
    status = loading.materialise_small(loading.export_file_status(lines, parsed))
    loading.report_rejected_files(status)
    return loading.load_log_exports(lines, status, parsed)


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad export lines with their reason, written to a quarantine table."""
    ws = Workspace(spark)
    bad = loading.quarantine_export_lines(_export_lines(spark, data_dir))
    return replace_table(bad, ws.table("quarantine_export_lines"),
                         ws.new_location("quarantine_export_lines"))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, bad lines, acceptance and weeks."""
    return loading.export_file_audit(_export_lines(spark, data_dir))


def latest_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest exported version of each course, student and week."""
    return loading.latest_export_rows(_export_lines(spark, data_dir))


def late_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted export rows that arrived a week or more after their due day."""
    return loading.late_export_rows(_export_lines(spark, data_dir))


def merge_export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_logs with the exports upserted; the stored table is the starting version."""
    ws = Workspace(spark)
    table = _register(spark, ws, data_dir, "user_logs")
    return pipelines.merge_exports_into(
        spark, _export_lines(spark, data_dir), table, ws.table("merged_exports"), ws)


def incremental_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export file appended once, in export order, a few files per batch."""
    ws = Workspace(spark)
    return pipelines.incremental_export_load(
        spark, _export_lines(spark, data_dir), ws.table("loaded_exports"),
        ws.table("export_ledger"), ws, files_per_batch=8)


def append_user_logs(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the accepted export rows to ``table`` and return the table.

    Without ``table`` the rows go to a new table in a fresh workspace, which
    is created with the 22 activity columns first.
    """
    ws = Workspace(spark)
    return pipelines.append_user_logs(
        spark, _export_lines(spark, data_dir), table or ws.table("user_logs"), ws)


def reload_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments table replaced by the validated departments file."""
    ws = Workspace(spark)
    table = _register(spark, ws, data_dir, "departments")
    return pipelines.reload_departments(spark, _department_lines(spark, data_dir), table, ws)


def initial_portal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first load from the export and departments files; returns the load counts."""
    ws = Workspace(spark)
    return pipelines.initial_portal_load(
        spark, _export_lines(spark, data_dir), _department_lines(spark, data_dir), ws)


def continue_portal_load(
    spark: SparkSession, data_dir: str, workspace: str = "portal"
) -> DataFrame:
    """Load the export files that the named workspace has not recorded; returns the load counts.

    Afterwards SQL over ``<workspace>.enriched_user_logs`` answers from all loads so far.
    """
    return pipelines.continue_portal_load(
        spark, _export_lines(spark, data_dir), _department_lines(spark, data_dir),
        Workspace(spark, name=workspace))


def add_depart_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_logs rewritten with the integer department key."""
    ws = Workspace(spark)
    return replace_table(loading.add_depart_id(_logs(spark, data_dir)), ws.table("user_logs"),
                         ws.new_location("user_logs"))


def normalize_avg_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_logs rewritten with the five mean columns as numbers."""
    ws = Workspace(spark)
    return replace_table(loading.normalize_avg_columns(_logs(spark, data_dir)),
                         ws.table("user_logs"), ws.new_location("user_logs"))


def dedupe_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_logs rewritten without exact repeated rows."""
    ws = Workspace(spark)
    return replace_table(loading.dedupe_user_logs(_logs(spark, data_dir)),
                         ws.table("user_logs"), ws.new_location("user_logs"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows breaking the load constraints."""
    return loading.constraint_violations(_depts(spark, data_dir), _logs(spark, data_dir))


def enriched_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched view defined over the stored tables."""
    ws = Workspace(spark)
    logs = _register(spark, ws, data_dir, "user_logs")
    depts = _register(spark, ws, data_dir, "departments")
    return pipelines.define_enriched_view(spark, logs, depts, ws.table("enriched_user_logs"))


# ---------------------------------------------------------------- estimates, graphs, models

def approx_distinct_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per department."""
    return approximate.approx_distinct_students_per_department(
        _logs(spark, data_dir), _depts(spark, data_dir))


def approx_activity_quantiles_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly events per week."""
    return approximate.approx_activity_quantiles_per_week(_logs(spark, data_dir))


def approx_course_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses holding at least 1% of the activity rows."""
    return approximate.approx_course_heavy_hitters(_logs(spark, data_dir))


def department_components_by_shared_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of departments connected through shared courses."""
    return graphs.department_components(_logs(spark, data_dir), _depts(spark, data_dir))


def shared_course_department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department pairs with the number of courses they share."""
    return graphs.shared_course_department_pairs(_logs(spark, data_dir), _depts(spark, data_dir))


def grade_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted grade for every student-course pair."""
    return models.grade_prediction(_logs(spark, data_dir))


def at_risk_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure risk for every student-course pair."""
    return models.at_risk_prediction(_logs(spark, data_dir))


def student_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students clustered by weekly activity profile."""
    return models.student_activity_clusters(_logs(spark, data_dir))


def avg_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each mean column agrees with the counters it summarizes."""
    return activity.avg_column_consistency(_logs(spark, data_dir))


def portal_report_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every notebook report written to its own table; returns their row counts."""
    ws = Workspace(spark)
    return pipelines.portal_report_notebook(
        spark, _logs(spark, data_dir), _depts(spark, data_dir), ws)


def course_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students, graded students, students per grade and mean grade per course."""
    return activity.course_grade_summary(_logs(spark, data_dir))


def department_funding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students per department by funding type."""
    return activity.department_funding_mix(_logs(spark, data_dir), _depts(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export week, course-student keys found in the logs, the exports or both."""
    return loading.export_reconciliation(_logs(spark, data_dir), _export_lines(spark, data_dir))


def export_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported version of a student's week with the time it was valid, stored as a table."""
    found = history.export_revision_history(_export_lines(spark, data_dir))
    return _store(found, Workspace(spark), "export_revisions")


def weekly_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly department report as it stood at each reporting time of the semester."""
    return history.weekly_report_as_of(
        export_revision_history(spark, data_dir), _depts(spark, data_dir))


def weekly_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw portal events rolled up to weekly counters and running means, stored as a table."""
    found = rollup.weekly_log_rollup(read_table(spark, data_dir, "events"))
    return _store(found, Workspace(spark), "weekly_logs")


def enrollment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logs split into enrolment records and weekly counters, both stored; returns the records."""
    ws, logs = Workspace(spark), _logs(spark, data_dir)
    _store(enrollments.weekly_counters(logs), ws, "weekly_counters")
    return _store(enrollments.enrollment_records(logs), ws, "enrollments")


def silent_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who have gone silent in a course that is still active."""
    return enrollments.silent_enrollments(_logs(spark, data_dir))


def activity_before_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events by the number of weeks left until each student's assessment."""
    return enrollments.activity_before_assessment(_logs(spark, data_dir))


def student_course_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's course history as one stored record, with two reports read off the records."""
    ws = Workspace(spark)
    timelines = _store(enrollments.student_course_timelines(_logs(spark, data_dir)), ws, "timelines")
    _store(enrollments.totals_from_timelines(timelines), ws, "student_course_totals")
    _store(enrollments.running_totals_from_timelines(timelines), ws, "cumulative_activity")
    return timelines


def course_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of courses with at least ten common students, and how far they overlap."""
    return enrollments.course_pair_overlap(_logs(spark, data_dir))


def students_in_week_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students of each department in every span of weeks, from stored weekly summaries."""
    summaries = week_spans.week_summaries(_logs(spark, data_dir), _depts(spark, data_dir))
    return week_spans.students_in_week_span(_store(summaries, Workspace(spark), "week_summaries"))
