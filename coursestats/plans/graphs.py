"""Departments linked through jointly taught courses.

Membership is the distinct (department id, course) pairs of the joined logs,
bounded by the size of the department dimension times the number of courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.operators.components import connected_components
from coursestats.operators.joins import bounded_broadcast, with_department
from coursestats.workspace import cut_lineage

def department_courses(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (dept_id, courseid) pairs among joined rows with a course."""
    joined = with_department(
        logs.where(F.col("courseid").isNotNull()).select("courseid", "depart"),
        departments, name_only=False,
    )
    return joined.select("dept_id", "courseid").distinct()


def department_components(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Connected groups of departments that share courses, labelled by their smallest id.

    Within each course every department is linked to the smallest one, which
    joins the same departments as linking all pairs.  A department without
    shared courses keeps its own id.
    """
    members = cut_lineage(department_courses(logs, departments))
    first = members.groupBy("courseid").agg(F.min("dept_id").alias("first_id"))
    components = connected_components(members.join(first, "courseid"), "dept_id", "first_id")
    labels = cut_lineage(
        departments.select(F.col("id").cast("long").alias("id"))
        .join(components, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    names = departments.select(F.col("id").cast("long").alias("id"), "department_name")
    return (
        labels.join(sizes, "label")
        .join(names, "id")
        .select("id", "department_name", F.col("label").alias("component"),
                F.col("component_size").cast("long").alias("component_size"))
    )


def shared_course_department_pairs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Pairs of department ids a < b with the number of courses both take part in.

    Courses are first reduced to their sorted set of department ids, and
    equal sets are counted once with their number of courses; pairs are then
    expanded per distinct set, so their number per set is bounded by the
    department dimension, not by the data.
    """
    members = department_courses(logs, departments)
    patterns = (
        members.groupBy("courseid")
        .agg(F.array_sort(F.collect_set("dept_id")).alias("depts"))
        .where(F.size("depts") > 1)
        .groupBy("depts")
        .agg(F.count(F.lit(1)).alias("n_courses"))
    )
    firsts = patterns.select("depts", "n_courses", F.posexplode("depts").alias("i", "dept_a"))
    pairs = firsts.select(
        "dept_a", "n_courses",
        F.explode(F.slice("depts", F.col("i") + 2, F.size("depts"))).alias("dept_b"),
    )
    counted = pairs.groupBy("dept_a", "dept_b").agg(
        F.sum("n_courses").cast("long").alias("shared_courses"))
    names = bounded_broadcast(departments.select(F.col("id").cast("long").alias("id"),
                                                 "department_name"))
    a = names.select(F.col("id").alias("dept_a"), F.col("department_name").alias("name_a"))
    b = names.select(F.col("id").alias("dept_b"), F.col("department_name").alias("name_b"))
    return counted.join(a, "dept_a").join(b, "dept_b").select(
        "dept_a", "dept_b", "name_a", "name_b", "shared_courses")
