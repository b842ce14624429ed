"""Schemas and fixed vocabularies of the portal data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of an activity export, in file order, with their stored types.
USER_LOGS_COLUMNS: list[tuple[str, str]] = [
    ("courseid", "int"),
    ("userid", "int"),
    ("num_week", "int"),
    ("s_all", "int"),
    ("s_all_avg", "string"),
    ("s_course_viewed", "int"),
    ("s_course_viewed_avg", "string"),
    ("s_q_attempt_viewed", "int"),
    ("s_q_attempt_viewed_avg", "string"),
    ("s_a_course_module_viewed", "int"),
    ("s_a_course_module_viewed_avg", "string"),
    ("s_a_submission_status_viewed", "int"),
    ("s_a_submission_status_viewed_avg", "string"),
    ("namer_level", "string"),
    ("name_vatt", "string"),
    ("depart", "string"),
    ("name_osno", "string"),
    ("name_formopril", "string"),
    ("leveled", "string"),
    ("num_sem", "int"),
    ("kurs", "int"),
    ("date_vatt", "string"),
]

LOG_COLUMN_NAMES: list[str] = [name for name, _ in USER_LOGS_COLUMNS]
INT_COLUMNS: list[str] = [name for name, kind in USER_LOGS_COLUMNS if kind == "int"]
TEXT_COLUMNS: list[str] = [name for name, kind in USER_LOGS_COLUMNS if kind == "string"]

# The five weekly counters and the text columns holding their running means.
COUNTER_COLUMNS: list[str] = [
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
]
AVG_COLUMNS: list[str] = [f"{c}_avg" for c in COUNTER_COLUMNS]

# Stored text columns are limited to this many characters.
MAX_TEXT_LENGTH = 255

# Grades that count as grades: '2' is a fail, '5' is excellent (compared as text).
VALID_GRADES: list[str] = ["2", "3", "4", "5"]
FAILING_GRADE = "2"
EXCELLENT_GRADE = "5"

# Funding codes of name_osno and how reports show them: 1 state-funded, 2 fee-paying.
FUNDING_LABELS: dict[str, str] = {"1": "бюджет", "2": "контракт"}

# Tables kept by week are partitioned on this column: the week, or the value
# below for rows without a week (weeks are small positive numbers).
WEEK_PARTITION = "week_part"
NULL_WEEK_PARTITION = -2147483648

# Labels of the two load counts.
DEPARTMENTS_LOADED = "Departments loaded:"
USER_LOGS_UPDATED = "User logs updated:"


def user_logs_schema(with_depart_id: bool = False) -> T.StructType:
    """The user_logs schema, optionally with the derived integer ``depart_id``."""
    fields = [T.StructField(n, _spark_type(k), True) for n, k in USER_LOGS_COLUMNS]
    if with_depart_id:
        fields.append(T.StructField("depart_id", T.IntegerType(), True))
    return T.StructType(fields)


def raw_user_logs_schema() -> T.StructType:
    """All 22 export columns as text, the shape a CSV line has before typing."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in LOG_COLUMN_NAMES])


DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("department_name", T.StringType(), True),
    ]
)


def _spark_type(kind: str) -> T.DataType:
    return T.IntegerType() if kind == "int" else T.StringType()
