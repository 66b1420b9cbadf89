"""Forecast each card's single-payment spending for the next month. Installments are already known.

The forecast is a scaled, exponentially weighted mean of the card's monthly totals. The decay and scale
are shared by all cards and chosen by a grid search that minimizes the absolute error in a backtest over
all known months. All candidates are evaluated in a single aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.calendar import month_index
from spendstar.functions.measures import is_purchase
from spendstar.functions.money import coalesce_zero
from spendstar.star import Star

# The first value of each tuple is the default when there is too little history to compare candidates.
_DECAYS = (0.85, 1.0, 0.7, 0.5, 0.25)
_SCALES = (1.0, 0.9, 0.8, 1.1, 1.2)
# Monthly decay of backtest errors. Older errors count less because spending habits change.
_ERROR_DECAY = 0.7


@dataclass(frozen=True)
class SmoothingModel:
    """Smoothing parameters: ``decay`` is a month's weight relative to the next, and ``scale`` multiplies the mean."""

    decay: float
    scale: float


def build_card_histories(star: Star, month: dt.date) -> DataFrame:
    """Return one row per card with single-payment spending before ``month``.

    ``history`` lists the ``age`` and ``total`` of each month with spending, latest first, and ``n_months``
    counts the months since the first. ``actual`` is the total for ``month`` and is used only for evaluation.
    """
    monthly_totals = (
        star.describe(
            star.facts.filter(is_purchase() & F.isnull("installment_no")),
            "calendar_date",
        )
        .groupBy(
            "card_id",
            (month_index(F.lit(month)) - month_index("calendar_date")).alias("age"),
        )
        .agg(F.sum("amount_brl").alias("total"))
    )
    return (
        monthly_totals.groupBy("card_id")
        .agg(
            coalesce_zero(F.expr("max(total) FILTER (WHERE age = 1)")).alias(
                "last_month"
            ),
            coalesce_zero(F.expr("max(total) FILTER (WHERE age = 0)")).alias("actual"),
            F.expr(
                "sort_array(collect_list((age, double(total) AS total)) FILTER (WHERE age > 0)) AS history"
            ),
            F.max("age").alias("n_months"),
        )
        .filter("n_months > 0")
    )


def _smoothed_level_sql(decay: float, n_holdout: str) -> str:
    """Build SQL for the weighted mean of all months since a card's first, excluding the latest ``n_holdout``."""
    weighted_total = f"if(month.age > {n_holdout}, month.total * pow({decay:e}, month.age - {n_holdout} - 1), 0)"
    n_train_months = f"(n_months - {n_holdout})"
    weight_sum = (
        n_train_months
        if decay == 1
        else f"((1 - pow({decay:e}, {n_train_months})) / (1 - {decay:e}))"
    )
    return f"aggregate(history, 0D, (total, month) -> total + {weighted_total}) / {weight_sum}"


def fit(histories: DataFrame) -> SmoothingModel:
    """Select the smoothing parameters with the lowest backtest error.

    Errors are summed as integers, so the result does not depend on partitioning.
    """
    outcome_sql = "aggregate(history, 0D, (total, month) -> if(month.age = hidden, month.total, total)) AS outcome"
    backtests = (
        histories.filter("n_months > 1")
        .withColumn("hidden", F.expr("explode(sequence(1, n_months - 1))"))
        .withColumn("weight", 100 * F.pow(F.lit(_ERROR_DECAY), F.col("hidden") - 1))
        .selectExpr(
            "weight",
            outcome_sql,
            *(f"{_smoothed_level_sql(d, 'hidden')} AS `{d}`" for d in _DECAYS),
        )
    )
    candidates = [
        SmoothingModel(decay, scale) for decay, scale in product(_DECAYS, _SCALES)
    ]
    errors = backtests.selectExpr(
        *(
            f"coalesce(sum(bigint(weight * abs(outcome - {c.scale:e} * `{c.decay}`))), 0)"
            for c in candidates
        )
    ).first()
    return candidates[errors.index(min(errors))]


def predict(model: SmoothingModel, histories: DataFrame) -> DataFrame:
    """Return each card's ``forecast`` with its previous month's total and its actual spending."""
    forecast = F.expr(_smoothed_level_sql(model.decay, "0")) * model.scale
    return histories.select(
        "card_id", "last_month", "actual", forecast.alias("forecast")
    )


def mae_aggregates() -> dict[str, Column]:
    """Return mean absolute error aggregates for the forecast and for a naive last-month baseline."""
    errors = {
        f"{name}_error": F.abs(F.col(name) - F.col("actual"))
        for name in ("forecast", "last_month")
    }
    return {name: F.avg(error.cast("double")) for name, error in errors.items()}
