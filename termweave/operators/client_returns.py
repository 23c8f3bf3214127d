"""How likely each client is to buy again soon, learned from how earlier clients went on.

A logistic regression is trained on the last period before the cutoff: what clients had done when
it began, and whether they bought during it. It then judges what they have done up to the cutoff.
Nothing from the cutoff on takes part in training or prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (30, 90, 365)
FEATURES = ("all_days", "since_first", "since_last", *(f"last_{n}" for n in RECENT_DAYS))


def buying_days(purchases: DataFrame) -> DataFrame:
    """``client_id, date``: the distinct days on which each client bought."""
    return purchases.where("client_id IS NOT NULL AND date IS NOT NULL").select("client_id", "date").distinct()


def client_histories(days: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """One row per client with a day before ``cutoff``: the features up to then, and ``returned``.

    ``returned`` tells whether the client also bought in the ``horizon`` days from ``cutoff`` on.
    Features are logarithms of counts of days.
    """
    before = F.date_diff(F.lit(cutoff), F.col("date"))
    counts = {
        "all_days": F.count_if(before > 0),
        "since_first": F.max(before),
        "since_last": F.min(F.when(before > 0, before)),
        **{f"last_{n}": F.count_if(before.between(1, n)) for n in RECENT_DAYS},
    }
    return (
        days.where(before > -horizon)
        .groupBy("client_id")
        .agg(*(F.log1p(count).alias(name) for name, count in counts.items()), F.bool_or(before <= 0).alias("returned"))
        .where("all_days > 0")
    )


def train(days: DataFrame, cutoff: dt.date, horizon: int) -> PipelineModel | None:
    """The model learned from the ``horizon`` days before ``cutoff``; None if no client had bought before them."""
    known = client_histories(days, cutoff - dt.timedelta(days=horizon), horizon).withColumn("label", F.col("returned").cast("double"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]).fit(known)


def predict(model: PipelineModel | None, histories: DataFrame) -> DataFrame:
    """``client_id, probability, returned``; without a model every probability is one half."""
    if model is None:
        return histories.select("client_id", F.lit(0.5).alias("probability"), "returned")
    return model.transform(histories).select("client_id", vector_to_array("probability")[1].alias("probability"), "returned")


def forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Mean probability less the share of clients that returned, and the area under the ROC curve."""
    scored = forecast.select("probability", F.col("returned").cast("double").alias("label"))
    bias = scored.agg(F.avg(F.col("probability") - F.col("label"))).first()[0]
    return bias or 0.0, BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
