"""Approximate and model-based queries, which have no exact SQL equivalent."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.models import forecast, merchant_category
from spendstar.models.segments import segment_cards
from spendstar.operators import sketches
from spendstar.plans.staging import materialize, materialize_with_metrics
from spendstar.schema import FACT_TABLE
from spendstar.sources.tables import read_table
from spendstar.star import Star

__all__ = [
    "approx_distinct_by_month",
    "approx_ticket_quantiles",
    "approx_frequent_merchants",
    "predict_merchant_category",
    "merchant_category_accuracy",
    "card_segments",
    "forecast_card_spend",
    "forecast_errors",
]

log = logging.getLogger(__name__)


def approx_distinct_by_month(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Estimate distinct cards and merchants per category from stored sketches, by month and over ``all`` months."""
    sketches_df = materialize(
        sketches.build_distinct_sketches(Star.from_folder(spark, data_dir)), keep_in
    )
    monthly_df, overall_df = (
        sketches.estimate_distinct(sketches_df, period)
        for period in (F.col("year_month"), F.lit("all"))
    )
    return monthly_df.union(overall_df)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts for each category."""
    return sketches.approx_ticket_quantiles(Star.from_folder(spark, data_dir))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants that account for about 0.4% or more of all purchases, with estimated counts."""
    return sketches.approx_frequent_merchants(read_table(spark, data_dir, FACT_TABLE))


def _predict_categories(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> tuple[DataFrame, merchant_category.Evaluation]:
    merchants_df = materialize(
        merchant_category.labelled_merchants(Star.from_folder(spark, data_dir))
    )
    model = materialize(merchant_category.train(merchants_df), keep_in)
    predictions_df = merchant_category.predict(model, merchants_df)
    predictions_df = materialize(
        predictions_df.select(
            "merchant_id", "known_category", "split_name", "predicted_category"
        )
    )
    return predictions_df, merchant_category.evaluate(model, predictions_df)


def predict_merchant_category(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Predict each merchant's category with a saved and reloaded model, and log the model's accuracy."""
    predictions_df, evaluation = _predict_categories(spark, data_dir, keep_in)
    log.info("Merchant categories: %s.", evaluation)
    return predictions_df


def merchant_category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the model's accuracy on held-out merchants and the majority-class baseline."""
    _, evaluation = _predict_categories(spark, data_dir)
    return spark.createDataFrame(
        [astuple(evaluation)], "n_test bigint, accuracy double, baseline double"
    )


def card_segments(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Assign each card to one of six segments and return its distance from that segment's stored centroid."""
    return segment_cards(read_table(spark, data_dir, FACT_TABLE), keep_in=keep_in).cards


def forecast_card_spend(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Return each card's forecast and actual spend for ``month``, and log the model and naive baseline MAE."""
    histories_df = materialize(
        forecast.build_card_histories(Star.from_folder(spark, data_dir), month)
    )
    forecasts_df, metrics = materialize_with_metrics(
        forecast.predict(forecast.fit(histories_df), histories_df),
        **forecast.mae_aggregates(),
    )
    log.info(
        "Mean absolute error: %(forecast_error)s, against %(last_month_error)s for the last month again.",
        metrics,
    )
    return forecasts_df


def forecast_errors(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Return one row with the mean absolute error of the spend forecasts and of the previous-month baseline."""
    mae_exprs = (expr.alias(name) for name, expr in forecast.mae_aggregates().items())
    return forecast_card_spend(spark, data_dir, month).agg(
        F.count("*").alias("n_cards"), *mae_exprs
    )
