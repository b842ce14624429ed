"""Enrolment reports against plain Python and against the reports they must agree with."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from compare import assert_same_rows, spark_rows
from conftest import sf_dir
from coursestats.plans import activity, enrollments, rollup, week_spans
from coursestats.sources.tables import read_table


def test_course_pairs_match_brute_force_with_a_student_in_every_course(spark):
    rng = random.Random(6)
    taken = {(u, c) for u in range(200) for c in rng.sample(range(60), 5)} | {(999, c) for c in range(60)}
    rows = [*taken, *list(taken)[:50], (None, 1), (1, None)]
    students = defaultdict(set)
    for user, course in taken:
        students[course].add(user)
    want = [(a, b, len(students[a] & students[b]), len(students[a] & students[b]) / len(students[a] | students[b]))
            for a, b in combinations(sorted(students), 2) if len(students[a] & students[b]) >= 3]
    logs = spark.createDataFrame(rows, "userid int, courseid int")
    for sizes in ({}, {"task_pairs": 50, "block_courses": 7}):
        assert_same_rows(spark_rows(enrollments.course_pair_overlap(logs, 3, **sizes)), want)


def test_timelines_answer_the_reports_over_the_logs(spark):
    for folder in ("sf0.001", "odd"):
        logs = read_table(spark, sf_dir(folder), "user_logs")
        timelines = enrollments.student_course_timelines(logs)
        assert_same_rows(spark_rows(enrollments.totals_from_timelines(timelines)),
                         spark_rows(activity.student_course_totals(logs)))
        assert_same_rows(spark_rows(enrollments.running_totals_from_timelines(timelines)),
                         spark_rows(activity.cumulative_activity(logs)))


def test_attributes_come_from_their_own_latest_week(spark):
    columns = ", ".join(f"{c} {'int' if c in ('num_sem', 'kurs') else 'string'}" for c in enrollments.ATTRIBUTES)
    def row(week, **known):
        return (1, 2, week, *[known.get(c) for c in enrollments.ATTRIBUTES])
    rows = [row(3, depart="7", kurs=2), row(5, depart="07", kurs=None), row(5, depart="1"), row(None, kurs=9, leveled="m"),
            row(5, depart="07")]
    got = enrollments.enrollment_records(
        spark.createDataFrame(rows, f"userid int, courseid int, num_week int, {columns}")).first()
    assert (got.first_week, got.last_week, got.depart, got.kurs, got.leveled, got.date_vatt) == (3, 5, "07", 2, "m", None)


def test_rollup_counts_calendar_weeks_over_the_year_end(spark):
    """Week 53 of 2026 is followed by week 1 of 2027; a repeated delivery counts once."""
    def event(i, day, kind="view", props='{"k": 13}'):
        return i, dt.datetime.fromisoformat(day), 5, kind, props
    events = [event(1, "2026-12-21T08:00"), event(1, "2026-12-21T08:00"), event(2, "2027-01-03T23:59", "click"),
              event(3, "2027-01-04T00:00", None), event(4, "2027-01-18T00:00"), event(5, "2027-01-18T00:00", props="{"),
              event(6, "2027-01-18T00:00", props='{"k": "x"}'), event(7, "2027-01-18T00:00", props=None)]
    got = rollup.weekly_log_rollup(spark.createDataFrame(
        events, "event_id long, ts timestamp_ntz, user_id long, event_type string, props string"))
    assert sorted((r.courseid, r.year, r.num_week, r.s_all, r.s_all_avg, r.s_course_viewed_avg) for r in got.collect()) == [
        (3, 2026, 52, 1, 1.0, 1.0), (3, 2026, 53, 1, 1.0, 0.5), (3, 2027, 1, 1, 1.0, 1 / 3), (3, 2027, 3, 1, 0.8, 0.4)]


def test_week_span_estimates_are_close(spark):
    logs, departments = (read_table(spark, sf_dir("sf0.1"), t) for t in ("user_logs", "departments"))
    spans = week_spans.students_in_week_span(week_spans.week_summaries(logs, departments))
    seen = defaultdict(set)
    for r in spark.sql("SELECT DISTINCT department_name, num_week, userid FROM {logs} JOIN {departments} "
                       "ON TRY_CAST(depart AS INT) = id WHERE num_week BETWEEN 6 AND 23 AND userid IS NOT NULL",
                       logs=logs, departments=departments).collect():
        seen[r.department_name, r.num_week].add(r.userid)
    names, want = {name for name, _ in seen}, {}
    for name in names:
        for first in range(6, 24):
            students = set()
            for last in range(first, 24):
                students |= seen.get((name, last), set())
                if students:
                    want[name, first, last] = len(students)
    got = {tuple(r)[:3]: r.students for r in spans.select("department_name", "first_week", "last_week", "students").collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] / want[k] - 1) for k in want) < 0.05
