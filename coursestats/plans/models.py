"""Learning from weekly activity: grade prediction, failure risk and activity clusters.

Features are aggregated per (student, course) pair or per student with
DataFrame aggregations; training and scoring use Spark MLlib pipelines, so
both run distributed.  Features never use the grade itself or the student
id.  Labelled pairs whose student id is divisible by ``HOLDOUT_MODULUS``
are kept out of training, so accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursestats.schema import COUNTER_COLUMNS, VALID_GRADES
from coursestats.workspace import cut_lineage

HOLDOUT_MODULUS = 5
SEED = 7

# Student and assessment attributes carried on every activity row.
ATTRIBUTE_COLUMNS = ["name_osno", "name_formopril", "leveled", "name_vatt"]
NUMERIC_ATTRIBUTES = ["kurs", "num_sem"]


def is_holdout(userid: str | Column = "userid") -> Column:
    """Pairs kept out of training: student id divisible by ``HOLDOUT_MODULUS``."""
    c = F.col(userid) if isinstance(userid, str) else userid
    return F.pmod(c, F.lit(HOLDOUT_MODULUS)) == 0


def index_attributes(rows: DataFrame) -> DataFrame:
    """The rows with ``<attribute>_idx``: each attribute text replaced by a numeric index.

    One pass finds the distinct texts of all attribute columns; NULL and
    unseen texts get an index of their own.
    """
    filled = rows.fillna("", subset=ATTRIBUTE_COLUMNS)
    indexer = StringIndexer(inputCols=ATTRIBUTE_COLUMNS,
                            outputCols=[f"{c}_idx" for c in ATTRIBUTE_COLUMNS],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    return indexer.fit(filled).transform(filled)


def pair_features(logs: DataFrame) -> DataFrame:
    """Activity features and grade facts per (userid, courseid) with both non-NULL.

    Output: ``userid``, ``courseid``, numeric features, the attribute indices,
    ``grades`` (number of distinct valid grades), ``grade`` (the valid grade
    when exactly one occurs) and ``any_fail`` / ``any_valid`` flags.
    """
    valid = F.col("namer_level").isin(*VALID_GRADES)
    # The weeks of a year are the bits of one number; a distinct count would first
    # keep all sums once for every pair and week.  Other week numbers are counted apart.
    usual = F.col("num_week").between(0, 63)
    aggs = [
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.coalesce(F.bit_count(F.bit_or(F.when(usual, F.expr("shiftleft(1L, num_week)")))),
                   F.lit(0)).cast("double").alias("weeks"),
        F.min("num_week").cast("double").alias("first_week"),
        F.max("num_week").cast("double").alias("last_week"),
        F.stddev_pop("s_all").alias("sd_s_all"),
    ]
    for c in COUNTER_COLUMNS:
        aggs += [F.sum(c).cast("double").alias(f"sum_{c}"), F.avg(c).alias(f"avg_{c}"),
                 F.max(c).cast("double").alias(f"max_{c}")]
    # Attribute texts arrive as numeric indices (see ``index_attributes``): a
    # text maximum would force a sort-based aggregation.
    aggs += [F.max(f"{c}_idx").cast("double").alias(f"{c}_idx") for c in ATTRIBUTE_COLUMNS]
    aggs += [F.max(c).cast("double").alias(c) for c in NUMERIC_ATTRIBUTES]
    # One flag per valid grade keeps the aggregation on plain hash aggregates
    # (a set of grades would need object aggregates, which sort when groups
    # are many).
    aggs += [F.max(F.col("namer_level") == F.lit(g)).alias(f"_has_{g}") for g in VALID_GRADES]
    aggs += [F.max(valid).alias("any_valid")]
    pair = ["userid", "courseid"]
    rows = index_attributes(logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()))
    # The rows of a pair lie far apart and a row is much narrower than its sums, so the rows travel.
    rows = rows.select(*pair, "num_week", "namer_level", *COUNTER_COLUMNS, *NUMERIC_ATTRIBUTES,
                       *[F.col(f"{c}_idx").cast("int") for c in ATTRIBUTE_COLUMNS]).repartition(*pair)
    pairs = rows.groupBy(*pair).agg(*aggs)
    unusual = logs.where(~usual).groupBy(*pair).agg(F.count_distinct("num_week").alias("_more_weeks"))
    pairs = pairs.join(unusual, pair, "left").withColumn(
        "weeks", F.col("weeks") + F.coalesce(F.col("_more_weeks"), F.lit(0))).drop("_more_weeks")
    flags = [F.coalesce(F.col(f"_has_{g}"), F.lit(False)) for g in VALID_GRADES]
    n_grades = sum((f.cast("int") for f in flags), F.lit(0))
    only = F.coalesce(*[F.when(f, F.lit(g)) for f, g in zip(flags, VALID_GRADES)])
    return pairs.select(
        *[c for c in pairs.columns if not c.startswith("_has_")],
        n_grades.alias("grades"),
        F.when(n_grades == 1, only).alias("grade"),
        F.coalesce(F.col(f"_has_{VALID_GRADES[0]}"), F.lit(False)).alias("any_fail"),
    )


def _numeric_feature_columns() -> list[str]:
    cols = ["n_rows", "weeks", "first_week", "last_week", "sd_s_all"]
    for c in COUNTER_COLUMNS:
        cols += [f"sum_{c}", f"avg_{c}", f"max_{c}"]
    return cols + NUMERIC_ATTRIBUTES


def _feature_stages() -> list:
    assembler = VectorAssembler(
        inputCols=_numeric_feature_columns() + [f"{c}_idx" for c in ATTRIBUTE_COLUMNS],
        outputCol="features", handleInvalid="keep")
    return [assembler]


def _fill(features: DataFrame) -> DataFrame:
    """Missing values filled, and the table materialised once.

    Fitting reads the features several times (indexers, split finding,
    training) and scoring once more; the checkpoint computes the aggregation
    over the logs a single time and cuts the lineage.
    """
    filled = features.fillna(0.0, subset=_numeric_feature_columns())
    return cut_lineage(filled)


def grade_prediction(logs: DataFrame, num_trees: int = 30, max_depth: int = 6) -> DataFrame:
    """Predicted grade ('2'-'5') for every student-course pair, from activity alone.

    Trained on pairs with exactly one distinct valid grade, except the
    held-out students, with a random forest.
    """
    features = _fill(pair_features(logs))
    train = features.where(F.col("grade").isNotNull() & ~is_holdout("userid"))
    label = StringIndexer(inputCol="grade", outputCol="label", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label",
                                    numTrees=num_trees, maxDepth=max_depth, seed=SEED)
    model = Pipeline(stages=[*_feature_stages(), label, forest]).fit(train)
    labels = model.stages[-2].labels
    to_grade = IndexToString(inputCol="prediction", outputCol="predicted_grade", labels=labels)
    scored = to_grade.transform(model.transform(features))
    return scored.select("userid", "courseid", "predicted_grade")


def at_risk_prediction(logs: DataFrame, num_trees: int = 30, max_depth: int = 6) -> DataFrame:
    """Risk of a failing grade (0-1) for every student-course pair.

    A pair is labelled 1 when any row has grade '2', 0 when it has other
    valid grades only; a random forest learns from the labelled pairs
    outside the hold-out and its class-1 probability is the risk.
    """
    features = _fill(pair_features(logs))
    labelled = features.withColumn(
        "label",
        F.when(F.col("any_fail"), F.lit(1.0)).when(F.col("any_valid"), F.lit(0.0)),
    )
    train = labelled.where(F.col("label").isNotNull() & ~is_holdout("userid"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label",
                                    numTrees=num_trees, maxDepth=max_depth, seed=SEED)
    model = Pipeline(stages=[*_feature_stages(), forest]).fit(train)
    scored = model.transform(features)
    risk = vector_to_array("probability")
    return scored.select(
        "userid", "courseid",
        F.when(F.size(risk) > 1, risk[1]).otherwise(F.lit(0.0)).alias("risk"),
    )


def student_activity_profiles(logs: DataFrame) -> DataFrame:
    """Per student: total events, active weeks, courses, weekly mean and spread, timing.

    ``late_share`` is the share of events in weeks after the student's median
    active week and ``week_span`` the weeks from first to last activity.
    """
    # All steps group by student, so the four columns are dealt out by student once.
    weekly = (
        logs.where(F.col("userid").isNotNull() & F.col("num_week").isNotNull())
        .select("userid", "courseid", "num_week", "s_all").repartition("userid")
        .groupBy("userid", "num_week")
        .agg(F.coalesce(F.sum("s_all"), F.lit(0)).cast("double").alias("events"),
             F.count_distinct("courseid").cast("double").alias("courses"))
    )
    per_student = weekly.groupBy("userid").agg(
        F.sum("events").alias("total_events"),
        F.count(F.lit(1)).cast("double").alias("active_weeks"),
        F.avg("events").alias("mean_weekly_events"),
        F.coalesce(F.stddev_pop("events"), F.lit(0.0)).alias("sd_weekly_events"),
        F.max("courses").alias("max_courses"),
        (F.max("num_week") - F.min("num_week")).cast("double").alias("week_span"),
        F.percentile_approx("num_week", 0.5).alias("_mid"),
        F.collect_list(F.struct("num_week", "events")).alias("_weeks"),
    )
    late = F.aggregate(
        F.filter("_weeks", lambda w: w["num_week"] > F.col("_mid")),
        F.lit(0.0), lambda acc, w: acc + w["events"])
    return per_student.select(
        "userid", "total_events", "active_weeks", "mean_weekly_events", "sd_weekly_events",
        "max_courses", "week_span",
        F.when(F.col("total_events") > 0, late / F.col("total_events")).otherwise(F.lit(0.0))
        .alias("late_share"),
    )


PROFILE_COLUMNS = ["total_events", "active_weeks", "mean_weekly_events", "sd_weekly_events",
                   "max_courses", "week_span", "late_share"]


def student_activity_clusters(logs: DataFrame, k: int = 4) -> DataFrame:
    """Students grouped into ``k`` engagement patterns by k-means on their scaled profiles."""
    profiles = cut_lineage(student_activity_profiles(logs))
    assembler = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select("userid", "cluster", *PROFILE_COLUMNS)
