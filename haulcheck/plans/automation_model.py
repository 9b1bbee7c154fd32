"""A model of which credits are automated, used to score credits with a missing flag.

Features come from three places:

* timing of the credit: hour of day, day of week, second of the minute, whether
  the time has a sub-second part, the task duration;
* the actor: how many credits the same employee has in the same second and on
  the same day (bulk tools write bursts no person can type);
* the order audit log: changes to the same load by the same actor in the same
  minute, and how many of those came from automated source systems.

Audit changes are first reduced to one row per (load, actor, minute) and then
joined on those keys, so a busy actor never multiplies credit rows. The model
is a Spark ML logistic regression fitted on all credits with a known flag; it
scores the credits whose flag is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import automated_source
from ..functions.text import norm
from ..functions.time import time_bucket, truncate_minute
from ..operators.report import DURATION
from ..session import store
from ..sources.tables import Tables

NUMERIC_FEATURES = ["hour", "weekday", "second", "has_fraction", "duration", "duration_missing",
                    "same_second", "same_day", "audit_changes", "audit_automated"]
CREDIT_KEYS = ["loadnum", "activitydatetime", "employee", "activity"]


def credit_features(t: Tables) -> DataFrame:
    """Every credit with its feature columns and ``label`` (1.0 / 0.0, null when unknown)."""
    credits = t.shipment_activity.select(
        *CREDIT_KEYS, DURATION, "isautomated",
        norm("employee").alias("_actor"), truncate_minute("activitydatetime").alias("_minute"),
        time_bucket("activitydatetime", 1).alias("_second"),
        F.to_date("activitydatetime").alias("_day"),
    )
    per_second = credits.groupBy("_actor", "_second").agg(F.count(F.lit(1)).alias("same_second"))
    per_day = credits.groupBy("_actor", "_day").agg(F.count(F.lit(1)).alias("same_day"))
    # Only changes to loads; orders have numbers of their own.
    audit = t.order_audit.where(F.col("entitytypeid") == 2).select(
        F.col("entityid").alias("_a_load"), norm("enteredbypartycode").alias("_a_actor"),
        truncate_minute("entereddate").alias("_a_minute"),
        automated_source("sourcesystemid").alias("_auto"),
    ).groupBy("_a_load", "_a_actor", "_a_minute").agg(
        F.count(F.lit(1)).alias("audit_changes"), F.count("_auto").alias("audit_automated"))
    rows = (
        credits.join(per_second, ["_actor", "_second"], "left")
        .join(per_day, ["_actor", "_day"], "left")
        .join(audit, (F.col("loadnum") == F.col("_a_load")) & (F.col("_actor") == F.col("_a_actor"))
              & (F.col("_minute") == F.col("_a_minute")), "left")
    )
    ts = F.col("activitydatetime")
    return rows.select(
        *CREDIT_KEYS,
        F.hour(ts).cast("double").alias("hour"),
        F.dayofweek(ts).cast("double").alias("weekday"),
        F.second(ts).cast("double").alias("second"),
        (F.extract(F.lit("SECOND"), ts) != F.floor(F.extract(F.lit("SECOND"), ts))).cast("double")
        .alias("has_fraction"),
        F.coalesce(F.col(DURATION).cast("double"), F.lit(0.0)).alias("duration"),
        F.col(DURATION).isNull().cast("double").alias("duration_missing"),
        F.log1p(F.col("same_second")).alias("same_second"),
        F.log1p(F.col("same_day")).alias("same_day"),
        F.log1p(F.coalesce("audit_changes", F.lit(0))).alias("audit_changes"),
        F.log1p(F.coalesce("audit_automated", F.lit(0))).alias("audit_automated"),
        F.col("isautomated").cast("double").alias("label"),
    )


def automation_pipeline(reg: float = 0.01, max_iter: int = 50) -> Pipeline:
    index = StringIndexer(inputCol="activity", outputCol="_activity_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_activity_ix"], outputCols=["_activity_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["_activity_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter,
                               standardization=True)
    return Pipeline(stages=[index, onehot, assemble, model])


def fit_automation_model(labelled: DataFrame, reg: float = 0.01) -> PipelineModel:
    return automation_pipeline(reg).fit(labelled)


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Credits with ``p_automated`` and the predicted flag."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(*CREDIT_KEYS, p.alias("p_automated"), (p >= F.lit(threshold)).alias("predicted"))


def automated_credit_classifier(t: Tables, reg: float = 0.01) -> DataFrame:
    """Fit on credits with a known flag and score the credits whose flag is missing."""
    # Indexing, fitting and scoring each read the features, so the joins behind them run once.
    features = store(credit_features(t), "credit-features").frame
    model = fit_automation_model(features.where(F.col("label").isNotNull()), reg)
    return score(model, features.where(F.col("label").isNull()))


def holdout_quality(t: Tables, test_share: float = 0.2, seed: int = 7, reg: float = 0.01) -> dict:
    """Held-out accuracy and area under ROC of the model, with the majority-class accuracy
    as the bar to compare against."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labelled = credit_features(t).where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([1 - test_share, test_share], seed)
    model = fit_automation_model(train, reg)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
    ).first()
    return {"auc": auc, "accuracy": stats.accuracy,
            "majority_accuracy": max(stats.positive_share, 1 - stats.positive_share)}
