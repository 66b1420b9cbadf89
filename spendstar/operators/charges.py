"""Charges that deserve a second look: refunded, doubled, recurring, badly converted or unusually large.

No window here runs over facts. They are first reduced to a row per day, month or distinct value, so
a card or merchant with a third of all rows makes no task larger than the calendar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions.calendar import month_index, format_month_index
from spendstar.functions.measures import is_purchase, is_refund
from spendstar.functions.money import mean
from spendstar.plans.joins import join_derived, join_lookup
from spendstar.plans.ordering import add_running_totals
from spendstar.plans.staging import materialize
from spendstar.schema import TOTAL
from spendstar.star import Star


def match_refunds(star: Star, max_days: int = 90) -> DataFrame:
    """Link each refund to the purchase that it most likely reverses, or to nothing.

    That is the latest purchase of the same size by the same card at the same merchant, up to
    ``max_days`` before; within a day, the one with the highest id.
    """
    charge = ["card_id", "merchant_id", "size"]
    facts = star.facts.select(
        "transaction_id", "card_id", "merchant_id", "date_id", "amount_brl"
    )
    facts = facts.withColumn("size", F.abs("amount_brl"))
    refunds = materialize(star.describe(facts.filter(is_refund()), "calendar_date"))
    # Few purchases are ever refunded, so most of them stop here.
    candidates = join_lookup(
        facts.filter(is_purchase()),
        refunds.select(*charge).distinct(),
        charge,
        "left_semi",
    )
    days = (
        star.describe(candidates, "calendar_date")
        .unionByName(refunds)
        .groupBy(*charge, "calendar_date")
        .agg(
            F.max(F.when(is_purchase(), F.col("transaction_id"))).alias("id"),
            F.max(is_refund()).alias("has_refund"),
        )
    )
    purchase = F.when(F.isnotnull("id"), F.struct("id", "calendar_date"))
    so_far = Window.partitionBy(*charge).orderBy("calendar_date")
    matches = (
        days.withColumn("latest", F.last(purchase, ignorenulls=True).over(so_far))
        .withColumn("days_between", F.datediff("calendar_date", "latest.calendar_date"))
        .filter(F.col("has_refund") & (F.col("days_between") <= max_days))
    )
    return join_derived(
        refunds, matches, [*charge, "calendar_date"], "left"
    ).selectExpr(
        "transaction_id AS refund_id",
        "calendar_date AS refund_date",
        "amount_brl",
        "latest.id AS purchase_id",
        "latest.calendar_date AS purchase_date",
        "days_between",
    )


def duplicate_charges(facts: DataFrame) -> DataFrame:
    """Purchases billed more than once within one load, and the ``excess`` charged. Nothing is removed."""
    charge = ["card_id", "merchant_id", "date_id", "amount_brl"]
    return (
        facts.filter(is_purchase())
        .groupBy(*charge, "installment_no", "loaded_at")
        .agg(F.min("transaction_id").alias("first_id"), F.count("*").alias("n_charges"))
        .filter("n_charges > 1")
        .select(
            "first_id",
            *charge,
            "n_charges",
            F.expr("amount_brl * (n_charges - 1)").cast(TOTAL).alias("excess"),
        )
    )


def recurring_charges(star: Star, min_months: int = 3) -> DataFrame:
    """Subscriptions: unbroken runs of months in which a merchant charged a card one amount, paid at once."""
    charge = ["card_id", "merchant_id", "amount_brl"]
    dated = star.describe(
        star.facts.filter(is_purchase() & F.isnull("installment_no")), "calendar_date"
    )
    months = dated.groupBy(*charge, month_index("calendar_date").alias("month")).agg(
        F.count("*").alias("n")
    )
    # A run is read off its last month. Grouping by run would hold a hash entry for nearly every purchase.
    by_month = Window.partitionBy(*charge).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    month = F.col("month")
    marks = {
        "starts": ~F.lag(month).over(by_month).eqNullSafe(month - 1),
        "ends": ~F.lead(month).over(by_month).eqNullSafe(month + 1),
        "n_so_far": F.sum("n").over(so_far),
    }
    at_start = {"first_month": month, "n_before": F.col("n_so_far") - F.col("n")}
    return (
        months.withColumns(marks)
        .withColumns(
            {
                name: F.max(F.when(F.col("starts"), value)).over(so_far)
                for name, value in at_start.items()
            }
        )
        .filter("ends")
        .selectExpr(
            *charge,
            "first_month",
            "month AS last_month",
            "coalesce(month - first_month, 0) + 1 AS n_months",
            "n_so_far - n_before AS n_charges",
        )
        .filter(F.col("n_months") >= min_months)
        .withColumns(
            {
                name: format_month_index(F.col(name))
                for name in ("first_month", "last_month")
            }
        )
    )


def _median_rates(conversions: DataFrame) -> DataFrame:
    """The exact lower median of each date's rates, from their histogram.

    ``percentile_disc`` would hold all distinct rates of a date in one task's memory. A band of one
    real has at most 10,000.
    """
    histogram = materialize(
        conversions.groupBy("date_id", "fx_rate").agg(F.count("*").alias("n"))
    )
    sizes = histogram.groupBy("date_id").agg(F.sum("n").alias("n_all"))
    return (
        add_running_totals(
            histogram, ["date_id"], F.floor("fx_rate"), ["fx_rate"], {"n_so_far": "n"}
        )
        .join(sizes, "date_id")
        .filter("2 * n_so_far >= n_all AND 2 * (n_so_far - n) < n_all")
        .select("date_id", F.col("fx_rate").alias("day_rate"))
    )


def fx_conversion_check(
    facts: DataFrame,
    amount_tolerance: Decimal = Decimal("0.01"),
    rate_tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Dollar facts whose reais are not dollars times rate, or whose rate is far from the day's median."""
    conversions = facts.dropna(subset=["amount_usd", "fx_rate"])
    return (
        join_derived(conversions, _median_rates(conversions), ["date_id"])
        .withColumn("expected_brl", F.expr("amount_usd * fx_rate").cast(TOTAL))
        .select(
            "transaction_id",
            "amount_brl",
            "expected_brl",
            "fx_rate",
            "day_rate",
            (F.expr("abs(amount_brl - expected_brl)") > amount_tolerance).alias(
                "wrong_amount"
            ),
            (
                F.expr("abs(fx_rate - day_rate)") > F.abs("day_rate") * rate_tolerance
            ).alias("odd_rate"),
        )
        .filter("wrong_amount OR odd_rate")
    )


def unusual_purchases(
    star: Star, history_days: int = 90, min_history: int = 10, factor: int = 10
) -> DataFrame:
    """Purchases above ``factor`` times the card's mean over the ``history_days`` before their own day."""

    def stands_out(amount: str) -> Column:
        return F.col(amount) * F.col("n_history") > F.col("history_total") * factor

    def over_history(column: str) -> Column:
        """A difference of two running totals, since a sliding frame is summed anew for every row."""
        by_day = Window.partitionBy("card_id").orderBy("day")
        until_yesterday, too_old = (
            F.sum(column).over(by_day.rangeBetween(Window.unboundedPreceding, -days))
            for days in (1, history_days + 1)
        )
        return until_yesterday - F.coalesce(too_old, F.lit(0))

    purchases = star.facts.filter(is_purchase())
    unusual_days = (
        star.describe(purchases, "calendar_date")
        .groupBy("card_id", "date_id", "calendar_date")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount_brl").alias("total"),
            F.max("amount_brl").alias("highest"),
        )
        .withColumn("day", F.unix_date("calendar_date"))
        .withColumns(
            {
                "n_history": over_history("n"),
                "history_total": over_history("total").cast(TOTAL),
            }
        )
        .filter((F.col("n_history") >= min_history) & stands_out("highest"))
    )
    return (
        join_derived(purchases, unusual_days, ["card_id", "date_id"])
        .filter(stands_out("amount_brl"))
        .withColumn("history_mean", mean(F.col("history_total"), F.col("n_history")))
        .select(
            "transaction_id",
            "card_id",
            "calendar_date",
            "amount_brl",
            "n_history",
            "history_mean",
        )
    )
