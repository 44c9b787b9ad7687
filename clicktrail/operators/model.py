"""Session conversion model: the chance that a session converts, from what is known early.

Features per session: its source, landing attributes (campaign medium and source, whether
there is a referrer, landing page and query) and its events in the first minutes, counted per
funnel step with conversion events left out so the label does not leak in.  A logistic
regression (Spark MLlib, trained with distributed gradient aggregation) is fit on sessions
that started before a cut-off and scores every session; the later sessions measure held-out
quality.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import Funnel
from clicktrail.functions.time import add_micros, ntz

CATEGORICAL = ["source", "utm_medium", "utm_source"]


def session_features(sessions_fct: DataFrame, events_fct: DataFrame, funnel: Funnel,
                     early_seconds: int = 300) -> DataFrame:
    """One row per session with model inputs and ``label`` (1 when it converted)."""
    s = sessions_fct.select(
        "session_id", "user_id", "session_start_time",
        F.coalesce("session_source", F.lit("unknown")).alias("source"),
        F.coalesce(F.lower(F.trim("session_utm_medium")), F.lit("none")).alias("utm_medium"),
        F.coalesce(F.lower(F.trim("session_utm_source")), F.lit("none")).alias("utm_source"),
        F.col("session_referrer").isNotNull().cast("double").alias("has_referrer"),
        F.col("session_landing_page").isNotNull().cast("double").alias("has_landing_page"),
        F.log1p(F.coalesce(F.length("session_landing_page_query"), F.lit(0))).alias("query_length"),
        F.col("session_conversion").cast("double").alias("label"))
    starts = sessions_fct.select(F.col("session_id").alias("_sid"), F.col("session_start_time").alias("_start"))
    ev = events_fct.where(F.col("session_id").isNotNull() & ~F.col("is_conversion_event"))
    ev = ev.join(starts, ev["session_id"] == starts["_sid"])
    ev = ev.where(F.col("event_time") <= add_micros(F.col("_start"), early_seconds * 1_000_000))
    counts = [F.count_if(F.col("event_funnel_position") == k).cast("double").alias(f"early_step_{k}")
              for k in range(funnel.n_steps + 1)]
    early = ev.groupBy("session_id").agg(*counts, F.count(F.lit(1)).cast("double").alias("early_events"))
    out = s.join(early, "session_id", "left")
    return out.fillna(0.0, subset=[c for c in early.columns if c != "session_id"])


def _numeric(features: DataFrame) -> list[str]:
    return ["has_referrer", "has_landing_page", "query_length", "early_events"] + [
        c for c in features.columns if c.startswith("early_step_")]


def fit_conversion_model(train: DataFrame, reg: float = 0.01, hashed_features: int = 1 << 12) -> PipelineModel:
    """Hash categories and numbers into one sparse vector and fit a logistic regression.

    Feature hashing needs no vocabulary, so campaign fields with many distinct values are
    never collected to the driver; the fit aggregates gradients across the cluster.
    """
    vec = FeatureHasher(inputCols=CATEGORICAL + _numeric(train), categoricalCols=CATEGORICAL,
                        outputCol="features", numFeatures=hashed_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[vec, lr]).fit(train)


def score_sessions(model: PipelineModel, features: DataFrame) -> DataFrame:
    return (model.transform(features)
            .withColumn("conversion_probability", vector_to_array("probability")[1]))


def held_out_auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def conversion_model(sessions_fct: DataFrame, events_fct: DataFrame, funnel: Funnel,
                     train_before: datetime) -> DataFrame:
    """Fit on sessions starting before ``train_before`` and score all sessions.

    Returns ``session_id, user_id, session_source, session_start_time, label,
    conversion_probability, in_training``.
    """
    cut = ntz(train_before)
    # The fit passes over its input several times; a checkpoint in the shared checkpoint
    # folder keeps them from recomputing the sessions and events each time.
    feats = (session_features(sessions_fct, events_fct, funnel)
             .withColumn("in_training", F.col("session_start_time") < cut).checkpoint())
    model = fit_conversion_model(feats.where("in_training"))
    return (score_sessions(model, feats)
            .select("session_id", "user_id", F.col("source").alias("session_source"), "session_start_time",
                    F.col("label").cast("int").alias("label"), "conversion_probability", "in_training",
                    "rawPrediction"))
