"""Forecast what each customer spends over the next 90 days from recency, frequency and spend so far.

The model is a least-squares fit of the log of later spend on the logs of the three features. A
forecast for some time learns from the features 90 days earlier and the spend that followed, so it
never sees a line dated after the time it is made for.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.columns import floor_days_between, time_literal

HORIZON = dt.timedelta(days=90)
TERMS = ["one", "recency", "frequency", "monetary"]


def features_as_of(clean: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Each customer's features from the lines before every given time, and its spend in the 90 days after.

    All times share one scan and one pair of aggregations, by invoice first.
    """
    date = F.col("invoice_date")
    by_invoice, by_customer, rows = [], [], []
    for i, time in enumerate(times):
        now, end = (time_literal(t) for t in (time, time + HORIZON))
        by_invoice += [
            F.max(F.when(date < now, date)).alias(f"last{i}"),
            F.sum(F.when(date < now, F.col("total_price"))).alias(f"spend{i}"),
            F.sum(F.when((date >= now) & (date < end), F.col("total_price"))).alias(f"next{i}"),
        ]
        by_customer += [
            F.struct(
                now.alias("as_of"),
                floor_days_between(F.max(f"last{i}"), now).cast("bigint").alias("recency"),
                F.count(f"last{i}").alias("frequency"),
                F.sum(f"spend{i}").cast("decimal(38,4)").alias("monetary"),
                F.coalesce(F.sum(f"next{i}"), F.lit(0)).cast("decimal(38,4)").alias("actual_spend"),
            ).alias(f"at{i}")
        ]
        rows.append(f"at{i}")
    invoices = clean.where(date.isNotNull()).groupBy("customer_id", "invoice").agg(*by_invoice)
    customers = invoices.groupBy("customer_id").agg(*by_customer)
    return customers.select("customer_id", F.explode(F.array(*rows)).alias("at")).select("customer_id", "at.*").where("frequency > 0")


def _terms() -> list[Column]:
    return [F.lit(1.0), *[F.log1p(F.col(name).cast("double")) for name in TERMS[1:]]]


def raw_forecast(weights: list[float]) -> Column:
    """The fitted curve turned back into money; never negative."""
    return F.greatest(F.expm1(sum(F.lit(w) * x for w, x in zip(weights, _terms()))), F.lit(0.0))


def fit_spend_model(known: DataFrame) -> dict[str, float]:
    """Weights of the terms, and the ``scale`` that makes forecasts add up to the spend they learned from.

    Only sums of products reach the driver. Without any customer all weights are 0, and so are the forecasts.
    """
    terms, target = _terms(), F.log1p(F.col("actual_spend").cast("double"))
    sums = known.agg(*[F.sum(a * b) for a in terms for b in [*terms, target]]).first()
    table = np.array([x or 0.0 for x in sums]).reshape(len(terms), -1)
    weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0].tolist()
    spent, forecast = known.agg(F.sum(F.col("actual_spend").cast("double")), F.sum(raw_forecast(weights))).first()
    return dict(zip(TERMS, weights)) | {"scale": spent / forecast if forecast else 0.0}


def forecast_spend(features: DataFrame, model: dict[str, float]) -> DataFrame:
    predicted = F.lit(model["scale"]) * raw_forecast([model[name] for name in TERMS])
    return features.select("as_of", "customer_id", "recency", "frequency", "monetary", predicted.alias("predicted_spend"), "actual_spend")


def backtest_error(forecasts: DataFrame) -> DataFrame:
    """How far forecasts were from what was spent, where that is known."""
    actual = F.col("actual_spend").cast("double")
    return forecasts.where("actual_spend is not null").groupBy("as_of").agg(
        F.count("*").alias("customers"),
        F.avg(actual).alias("mean_spend"),
        F.avg("predicted_spend").alias("mean_forecast"),
        F.avg(F.abs(F.col("predicted_spend") - actual)).alias("mean_absolute_error"),
    )
