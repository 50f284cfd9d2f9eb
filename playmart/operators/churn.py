"""Churn propensity: who is likely to cancel, learned from past cancellations.

Features are per-listener activity aggregates (one grouped pass over the
log, combined map-side); the label is whether the listener ever reached the
cancellation confirmation page. Pages that are part of cancelling are left
out of the features. A logistic regression (Spark ML, trained on the
executors) is fit on all listeners and scores every listener; a
deterministic hash split serves to measure it on listeners it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.plays import known_listener

CHURN_PAGE = "Cancellation Confirmation"
CANCEL_PAGES = ("Cancel", CHURN_PAGE)

# Activity pages counted as features, each per event.
FEATURE_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
                 "Roll Advert", "Home", "Help", "Settings", "Error", "Logout",
                 "Upgrade", "Downgrade", "Submit Upgrade", "Submit Downgrade")

DAY_MS = 86_400_000


def _col_name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def listener_features(events: DataFrame) -> DataFrame:
    rows = known_listener(events)
    page_counts = [F.count_if(F.col("page") == p).alias(_col_name(p)) for p in FEATURE_PAGES]
    agg = rows.groupBy(F.col("userId").try_cast("bigint").alias("user_id")).agg(
        F.max(F.col("page").isin(CHURN_PAGE).cast("int")).alias("label"),
        F.count_if(~F.col("page").isin(*CANCEL_PAGES)).alias("events"),
        F.countDistinct("sessionId").alias("sessions"),
        F.count_distinct(F.floor(F.col("ts") / DAY_MS)).alias("active_days"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        ((F.max("ts") - F.min("ts")) / F.lit(DAY_MS)).alias("span_days"),
        ((F.max("ts") - F.min("registration")) / F.lit(DAY_MS)).alias("tenure_days"),
        *page_counts)
    per = [(_col_name(p), F.col(_col_name(p)) / F.greatest(F.col("events"), F.lit(1)))
           for p in FEATURE_PAGES]
    out = agg.withColumns({f"{name}_rate": expr for name, expr in per})
    out = out.withColumn("events_per_session",
                         F.col("events") / F.greatest(F.col("sessions"), F.lit(1)))
    return out.na.fill(0.0)


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("user_id", "label")]


def split(features: DataFrame, test_share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic hash split of listeners: ``test_share`` percent held out."""
    bucket = F.abs(F.xxhash64("user_id")) % 100
    return features.where(bucket >= test_share), features.where(bucket < test_share)


def fit(train: DataFrame, reg: float = 0.1):
    cols = feature_columns(train)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=50, weightCol="weight"),
    ])
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    # weight classes so the rare cancellations count as much as the rest
    w = F.when(F.col("label") == 1, F.lit(0.5 / max(positives, 1e-6))) \
        .otherwise(F.lit(0.5 / max(1.0 - positives, 1e-6)))
    return pipeline.fit(train.withColumn("weight", w))


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("weight", F.lit(1.0)))
    return scored.select("user_id", "label",
                         F.element_at(vector_to_array("probability"), 2).alias("churn_score"))


def held_out_auc(model, test: DataFrame) -> float:
    scored = model.transform(test.withColumn("weight", F.lit(1.0)))
    return BinaryClassificationEvaluator(labelCol="label",
                                         rawPredictionCol="rawPrediction").evaluate(scored)


def churn_propensity(events: DataFrame) -> DataFrame:
    """Fit on every listener and score every listener.

    ``split`` and ``held_out_auc`` measure the model on listeners it has not
    seen; the scoring job itself learns from the whole log.
    """
    features = listener_features(events)
    model = fit(features)
    return score(model, features).select("user_id", F.col("label").alias("cancelled"),
                                         "churn_score")
