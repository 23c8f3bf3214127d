"""The forecast of returning clients: what it may know, and how good it is on stored purchases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from termweave.operators import client_returns
from termweave.plans import inputs, sales_jobs
from termweave.runtime import scratch_path

CUTOFF = dt.date(2020, 10, 1)


def bought(spark, rows):
    return spark.createDataFrame(rows, "client_id long, date date")


def test_only_days_within_the_horizon_count_as_return(spark):
    offsets = {1: [-1, 0], 2: [-400, 89], 3: [-5, 90], 4: [0, 5], 5: [-1, -1]}
    rows = [(client, CUTOFF + dt.timedelta(days=n)) for client, days in offsets.items() for n in days]
    days = client_returns.buying_days(bought(spark, [*rows, (None, CUTOFF), (6, None)]))
    histories = client_returns.client_histories(days, CUTOFF, 90)
    assert {row.client_id: row.returned for row in histories.collect()} == {1: True, 2: True, 3: False, 5: False}


def test_without_earlier_clients_nothing_is_known(spark):
    days = bought(spark, [(1, CUTOFF - dt.timedelta(days=1)), (1, CUTOFF)])
    assert client_returns.train(days, CUTOFF, 90) is None
    forecast = client_returns.predict(None, client_returns.client_histories(days, CUTOFF, 90))
    assert [tuple(row) for row in forecast.collect()] == [(1, 0.5, True)]


@pytest.fixture(scope="module")
def model_path(spark):
    return scratch_path(spark, "return_model")


@pytest.fixture(scope="module")
def forecast(spark, sf001, model_path):
    return sales_jobs.client_return_forecast(spark, sf001, out=model_path)


def test_forecast_is_about_as_good_as_ranking_by_buying_days(spark, sf001, forecast):
    bias, area = client_returns.forecast_errors(forecast)
    days = client_returns.buying_days(inputs.purchases(spark, sf001)).where(F.col("date") < F.lit(CUTOFF))
    counts = days.groupBy("client_id").agg(F.count("*").cast("double").alias("probability"))
    _, by_days = client_returns.forecast_errors(forecast.drop("probability").join(counts, "client_id"))
    assert forecast.count() == counts.count()
    assert abs(bias) <= 0.15 and area >= by_days - 0.05


def test_later_purchases_do_not_change_the_forecast(spark, sf001, forecast, model_path):
    days = client_returns.buying_days(inputs.purchases(spark, sf001)).where(F.col("date") < F.lit(CUTOFF))
    histories = client_returns.client_histories(days, CUTOFF, 90)
    for model in (client_returns.train(days, CUTOFF, 90), PipelineModel.load(model_path)):
        again = client_returns.predict(model, histories).withColumnRenamed("probability", "again")
        assert forecast.join(again, "client_id").where("abs(probability - again) > 1e-6").isEmpty()
