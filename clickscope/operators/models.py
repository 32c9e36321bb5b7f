"""Learned models over shop activity, trained and applied with Spark ML.

All three are distributed estimators fitted on DataFrames: k-means segments of
users, a logistic model of whether a session pays given its early actions, and
implicit-feedback matrix factorisation (ALS) for category recommendations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.activity import user_activity_summary
from clickscope.storage import cut_lineage

# Implicit-feedback weight of each action kind for recommendations.
FEEDBACK_WEIGHTS = {"click": 1.0, "order": 3.0, "pay": 5.0}
# Number of first actions of a session that the propensity model may see.
EARLY_ACTIONS = 5
PROFILE_FEATURES = ["age_decades", "age_known", "female", "male"]


def user_behavior_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user activity profile with shares of each action kind and the owner's age."""
    summary = user_activity_summary(actions)
    ages = users.groupBy("user_id").agg(F.max(F.when(F.col("age").between(0, 120), F.col("age"))).alias("age"))
    a = F.col("actions").cast("double")
    return summary.join(ages, "user_id", "left").select(
        "user_id",
        "actions",
        "sessions",
        F.log1p("actions").alias("log_actions"),
        (a / F.greatest(F.col("sessions"), F.lit(1))).alias("actions_per_session"),
        (F.col("searches") / a).alias("search_share"),
        (F.col("clicks") / a).alias("click_share"),
        (F.col("orders") / a).alias("order_share"),
        (F.col("payments") / a).alias("pay_share"),
        F.col("age").cast("double").alias("age"),
    )


def user_behavior_clusters(actions: DataFrame, users: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign every active user to one of ``k`` behaviour segments (k-means on scaled features).

    Missing ages are imputed with the median; features are standardised so no
    single scale dominates the distance.
    """
    features = cut_lineage(user_behavior_features(actions, users))
    cols = ["log_actions", "actions_per_session", "search_share", "click_share", "order_share", "pay_share", "age"]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median"),
            VectorAssembler(inputCols=[c if c != "age" else "age_filled" for c in cols], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=int(k), seed=int(seed), featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "actions", "sessions",
        "search_share", "click_share", "order_share", "pay_share", "age",
    )


def session_early_features(actions: DataFrame, early: int = EARLY_ACTIONS) -> DataFrame:
    """Per session: features of its first ``early`` actions (excluding payments) and the label.

    The label is whether the session has any payment; payments are never
    features, so the label does not leak.  Rows are first counted per
    (session, time, page) with their kinds, and the early actions are the runs
    that start within the first ``early`` rows in (time, page) order (a run of
    tied rows is taken whole).  Every run holds at least one row, so these are
    among the first ``early`` runs: a ``row_number() <= early`` filter, which
    Spark applies as a per-task limit before the exchange, so even a hot
    session reaches its final task as a few rows per map task.
    """
    runs = actions.groupBy("session_id", "action_ts", "page_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
        F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
        F.count_if(F.size("order_category_ids") > 0).alias("orders"),
        F.max((F.size("pay_category_ids") > 0).cast("int")).alias("paid"),
        F.max(F.col("user_id").isNotNull().cast("int")).alias("known"),
    )
    labels = actions.groupBy(F.col("session_id").alias("l_session")).agg(
        F.max((F.size("pay_category_ids") > 0).cast("int")).cast("double").alias("label"), F.min("user_id").alias("owner")
    )
    order = Window.partitionBy("session_id").orderBy("action_ts", "page_id")
    first_runs = runs.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= F.lit(int(early)))
    ranked = first_runs.withColumn(
        "before", F.coalesce(F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    head = F.col("before") < F.lit(int(early))
    features = ranked.groupBy("session_id").agg(
        F.sum(F.when(head, F.col("searches")).otherwise(0)).cast("double").alias("early_searches"),
        F.sum(F.when(head, F.col("clicks")).otherwise(0)).cast("double").alias("early_clicks"),
        F.sum(F.when(head, F.col("orders")).otherwise(0)).cast("double").alias("early_orders"),
        F.count_distinct(F.when(head, F.col("page_id"))).cast("double").alias("early_pages"),
        F.max(F.when(head, F.col("known")).otherwise(0)).cast("double").alias("logged_in"),
    )
    joined = features.join(labels, features["session_id"].eqNullSafe(labels["l_session"]))
    return joined.select(
        "session_id", "owner", "label", "early_searches", "early_clicks", "early_orders", "early_pages", "logged_in"
    )


def profile_features(users: DataFrame) -> DataFrame:
    """One row per user: age in decades (0 if unknown or impossible), whether it is known, and the stated sex."""
    age = F.max(F.when(F.col("age").between(0, 120), F.col("age")))
    sex = F.lower(F.trim("sex"))
    stated = lambda *names: F.coalesce(F.max(sex.isin(*names).cast("double")), F.lit(0.0))
    return users.groupBy(F.col("user_id").alias("owner")).agg(
        (F.coalesce(age, F.lit(0)) / 10).alias("age_decades"), age.isNotNull().cast("double").alias("age_known"),
        stated("female", "f").alias("female"), stated("male", "m").alias("male"),
    )


def pay_propensity_model(actions: DataFrame, users: DataFrame, early: int = EARLY_ACTIONS, seed: int = 11) -> DataFrame:
    """Fit a logistic model of payment on early actions and the owner's profile; score every session.

    Sessions are split by a hash of their id: 80% train, 20% held out.  Each row
    carries its split, the label, the predicted probability and the held-out
    area under the ROC curve of the fitted model.
    """
    profiles = profile_features(users)
    known = session_early_features(actions, early).join(profiles, "owner", "left").fillna(0.0, PROFILE_FEATURES)
    data = cut_lineage(known).withColumn(
        "split", F.when(F.pmod(F.xxhash64(F.lit(int(seed)), "session_id"), F.lit(10)) < 8, "train").otherwise("test")
    )
    cols = ["early_searches", "early_clicks", "early_orders", "early_pages", "logged_in", *PROFILE_FEATURES]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    held_out = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out) if held_out.limit(1).count() else None
    return scored.select(
        "session_id",
        "split",
        "label",
        vector_to_array("probability").getItem(1).alias("pay_probability"),
        F.lit(auc).cast("double").alias("test_auc"),
    )


def category_feedback(actions: DataFrame) -> DataFrame:
    """Implicit feedback strength per (user, category) from clicks, orders and payments."""
    known = actions.where(F.col("user_id").isNotNull())
    click = known.where(F.col("click_category_id").isNotNull()).select(
        "user_id", F.col("click_category_id").alias("category_id"), F.lit(FEEDBACK_WEIGHTS["click"]).alias("w"))
    order = known.select("user_id", F.explode(F.array_distinct("order_category_ids")).alias("category_id"),
                         F.lit(FEEDBACK_WEIGHTS["order"]).alias("w"))
    pay = known.select("user_id", F.explode(F.array_distinct("pay_category_ids")).alias("category_id"),
                       F.lit(FEEDBACK_WEIGHTS["pay"]).alias("w"))
    return click.unionByName(order).unionByName(pay).groupBy("user_id", "category_id").agg(F.sum("w").alias("strength"))


def _numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """Distinct values of ``column`` with consecutive integers from 0, counted within hash groups."""
    values = df.select(column).distinct().withColumn("part", F.pmod(F.xxhash64(column), F.lit(1024)))
    sizes = values.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # at most 1024 rows
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(column))
    return values.withColumn("nth", within).join(starts, "part").select(column, (F.col("start") + F.col("nth") - 1).cast("int").alias(number))


def category_recommendations(actions: DataFrame, k: int = 10, rank: int = 10, seed: int = 3) -> DataFrame:
    """Top ``k`` categories per user from implicit-feedback ALS, with their scores.

    ALS takes 32-bit ids, so users and categories are numbered first and mapped back.
    """
    raw = cut_lineage(category_feedback(actions))
    users, items = (cut_lineage(_numbered(raw, c, n)) for c, n in (("user_id", "user"), ("category_id", "item")))
    feedback = raw.join(users, "user_id").join(items, "category_id").select("user", "item", "strength")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=int(rank),
        maxIter=10, regParam=0.1, alpha=1.0, seed=int(seed), coldStartStrategy="drop", checkpointInterval=5,
    )
    model = als.fit(feedback)
    recs = model.recommendForAllUsers(int(k))
    ranked = recs.select("user", F.posexplode("recommendations").alias("pos", "rec")).withColumn("item", F.col("rec.item"))
    return ranked.join(users, "user").join(items, "item").select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "category_id",
        F.col("rec.rating").cast("double").alias("score"),
    )
