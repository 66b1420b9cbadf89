"""Standard reports on card spending.

Months always refer to the purchase date, not the statement date. A sum over no facts is null, and
nulls sort first in descending order. Strings sort by code point and serve as the tiebreaker in
top-N reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.functions.money import format_brazilian_number, mean, percentage
from spendstar.plans.combine import union_by_name
from spendstar.plans.joins import join_derived, join_lookup
from spendstar.plans.ordering import add_running_totals, top_n_per_group
from spendstar.plans.rollup import aggregate_cells
from spendstar.plans.staging import materialize
from spendstar.schema import CARD, CATEGORY, DATE, MERCHANT, RATE, TOTAL
from spendstar.star import MONTH_COLUMNS, Star

# Bucket width in BRL for ranking holders. Each bucket has at most 100,000 distinct totals.
_RANK_BAND = 1000


def _order_by_purchases_desc() -> Column:
    return F.desc_nulls_first("purchases")


def _aggregate_purchases(star: Star, *by: str) -> DataFrame:
    return star.group_by(*by, where=m.is_purchase()).agg(
        m.n_purchases(), m.purchases(), m.avg_ticket()
    )


def spend_by_card(star: Star) -> DataFrame:
    """Aggregate gross, refunded and net spend by card over the whole period."""
    return (
        star.group_by(*CARD.key)
        .agg(m.n_transactions(), m.net(), m.purchases(), m.refunds(), m.avg_ticket())
        .orderBy(_order_by_purchases_desc(), *CARD.key)
    )


def spend_by_card_month(star: Star) -> DataFrame:
    """Aggregate spend by card and month."""
    return (
        star.group_by(*MONTH_COLUMNS, *CARD.key)
        .agg(m.n_transactions(), m.net(), m.purchases())
        .orderBy("year_no", "month_no", _order_by_purchases_desc(), *CARD.key)
    )


def card_kpis(star: Star) -> DataFrame:
    """Compute transaction counts and the total, mean, maximum and minimum purchase for each card."""
    counts = (m.n_transactions(), m.n_purchases(), m.n_refunds())
    return (
        star.group_by(*CARD.key)
        .agg(*counts, m.purchases(), m.avg_ticket(), m.max_purchase(), m.min_purchase())
        .orderBy(_order_by_purchases_desc(), *CARD.key)
    )


def monthly_holder_rank(star: Star) -> DataFrame:
    """Rank holders by purchases within each month. Ties share a rank, and holders with no purchases rank first.

    ``rank()`` would sort all of a month's holders in one task. Instead, the rank is computed as one plus
    the number of preceding holders, using a running count over the month's distinct totals.
    """
    month_cols = ["year_no", "month_no"]
    totals_df = star.group_by(*MONTH_COLUMNS, "holder_name").agg(m.purchases())
    totals_df = materialize(
        totals_df.withColumn("standing", F.expr("coalesce(-purchases, -1e20BD)"))
    )
    ranks_df = add_running_totals(
        totals_df.groupBy(*month_cols, "standing").agg(F.count("*").alias("n_tied")),
        groups=month_cols,
        band=F.expr(f"standing div {_RANK_BAND}"),
        order=["standing"],
        totals={"n_so_far": "n_tied"},
    ).selectExpr(*month_cols, "standing", "n_so_far - n_tied + 1 AS month_rank")
    return (
        join_derived(totals_df, ranks_df, [*month_cols, "standing"])
        .select(*MONTH_COLUMNS, "holder_name", "purchases", "month_rank")
        .orderBy(*month_cols, "month_rank", "holder_name")
    )


def top_categories(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by spend, each with its percentage of total spend.

    The rollup adds the grand total as an extra row, so the unpartitioned window covers only ``n + 1`` rows.
    """
    top_df = (
        aggregate_cells(star.cells("category", where=m.is_purchase()), ["category"])
        .rollup("category")
        .agg(m.n_purchases(), m.purchases(), m.avg_ticket())
        .orderBy(_order_by_purchases_desc(), F.asc_nulls_first("category"))
        .limit(n + 1)
    )
    grand_total = F.max("purchases").over(Window.partitionBy())
    return (
        top_df.withColumn("pct_of_total", percentage(F.col("purchases"), grand_total))
        .filter("category IS NOT NULL")
        .orderBy(_order_by_purchases_desc(), "category")
    )


def category_by_card(star: Star) -> DataFrame:
    """Aggregate purchases by category and card, with the highest spend first in each category."""
    totals_df = _aggregate_purchases(star, "category", *CARD.key).drop("avg_ticket")
    return totals_df.orderBy("category", _order_by_purchases_desc(), *CARD.key)


def monthly_totals(star: Star) -> DataFrame:
    """Aggregate purchases, refunds and net spend across all cards for each month that has facts."""
    return (
        star.group_by(*MONTH_COLUMNS, "year_month")
        .agg(m.n_transactions(), m.purchases(), m.refunds(), m.net())
        .orderBy("year_no", "month_no")
    )


def month_over_month(star: Star) -> DataFrame:
    """Compute purchase growth over the previous month with facts. The window covers only one row per month."""
    change_pct = percentage(
        F.expr("purchases - previous_purchases"), F.col("previous_purchases"), TOTAL
    )
    return (
        star.group_by(*MONTH_COLUMNS)
        .agg(m.purchases())
        .withColumn(
            "previous_purchases",
            F.lag("purchases").over(Window.orderBy("year_no", "month_no")),
        )
        .withColumn("change_pct", change_pct)
        .orderBy("year_no", "month_no")
    )


def monthly_refund_impact(star: Star) -> DataFrame:
    """Return gross, refunded and net spend by month. Each refund is assigned to a month by its own date."""
    return monthly_totals(star).select(*MONTH_COLUMNS, "purchases", "refunds", "net")


def top_merchants(star: Star, n: int = 15) -> DataFrame:
    """Return the top ``n`` merchants by spend, treating each spelling as a separate merchant."""
    return (
        _aggregate_purchases(star, "merchant")
        .orderBy(_order_by_purchases_desc(), "merchant")
        .limit(n)
    )


def _aggregate_visits(star: Star) -> DataFrame:
    grouped = star.group_by("holder_name", "merchant", where=m.is_purchase())
    return grouped.agg(m.n_purchases().alias("n_visits"), m.purchases())


def merchant_by_holder(star: Star) -> DataFrame:
    """Aggregate visits and spend by holder and merchant."""
    return _aggregate_visits(star).orderBy(
        "holder_name", _order_by_purchases_desc(), "merchant"
    )


def top_merchants_per_holder(star: Star, n: int = 10) -> DataFrame:
    """Return each holder's top ``n`` merchants, with their percentages of the holder's total spend.

    Totals are aggregated separately because a window sum would shuffle all of a holder's merchants to one task.
    """
    visits_df = materialize(_aggregate_visits(star))
    holder_totals_df = visits_df.groupBy("holder_name").agg(
        F.sum("purchases").alias("spent")
    )
    return (
        top_n_per_group(
            visits_df, ["holder_name"], [_order_by_purchases_desc(), "merchant"], n
        )
        .join(holder_totals_df, "holder_name")
        .select(
            "holder_name",
            F.col("place").alias("merchant_rank"),
            "merchant",
            "n_visits",
            "purchases",
            percentage(F.col("purchases"), F.col("spent")).alias("pct_of_holder"),
        )
    )


def _single_and_installment_measures() -> list[Column]:
    is_single = f"{m.PURCHASE} AND NOT is_installment"
    is_installment = f"{m.PURCHASE} AND is_installment"
    return [
        m.count_where(is_single).alias("n_single"),
        m.count_where(is_installment).alias("n_installment"),
        m.sum_where(is_single).alias("single_total"),
        m.sum_where(is_installment).alias("installment_total"),
    ]


def payment_mix(star: Star) -> DataFrame:
    """Compare single-payment and installment purchases by count and by value."""
    unpivot_sql = "stack(2, 'À vista (Única)', n_single, single_total, 'Parcelada', n_installment, installment_total)"
    return (
        star.cells("is_installment", where=m.is_purchase())
        .agg(*_single_and_installment_measures())
        .selectExpr(
            "n_single + n_installment AS n_all",
            f"{unpivot_sql} AS (payment_type, n_purchases, purchases)",
        )
        .filter("n_purchases > 0")
        .select(
            "payment_type",
            "n_purchases",
            percentage(F.col("n_purchases"), F.col("n_all")).alias("pct_of_count"),
            "purchases",
            mean(F.col("purchases"), F.col("n_purchases")).alias("avg_ticket"),
        )
        .orderBy(F.desc("n_purchases"), "payment_type")
    )


def installments_by_holder(star: Star) -> DataFrame:
    """Compute the count and value of each holder's single-payment and installment purchases."""
    by_holder = star.cells("holder_name", "is_installment").groupBy("holder_name")
    return by_holder.agg(*_single_and_installment_measures()).orderBy("holder_name")


def spend_by_weekday(star: Star) -> DataFrame:
    """Aggregate purchases by day of the week, starting on Monday."""
    return _aggregate_purchases(star, "weekday_no", "day_name").orderBy("weekday_no")


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Compare weekend and weekday purchases. Holidays from Monday to Friday count as weekdays."""
    day_type = (
        F.when(F.col("is_weekend"), "Fim de semana")
        .otherwise("Dia útil")
        .alias("day_type")
    )
    totals_df = _aggregate_purchases(star, "is_weekend")
    return totals_df.select(day_type, "n_purchases", "purchases", "avg_ticket").orderBy(
        "day_type"
    )


def refunds_by_card(star: Star) -> DataFrame:
    """Aggregate refunds and credits by card, with the largest refunded amount first."""
    return (
        star.group_by(*CARD.key, where=m.is_refund())
        .agg(m.n_refunds(), m.refunds(), m.largest_refund())
        .orderBy("refunds", *CARD.key)
    )


def refunds_by_category(star: Star) -> DataFrame:
    """Aggregate refunds and credits by category, with the largest refunded amount first."""
    by_category = star.group_by("category", where=m.is_refund())
    return by_category.agg(m.n_refunds(), m.refunds()).orderBy("refunds", "category")


def dollar_purchases(star: Star) -> DataFrame:
    """Return USD purchases, the small subset of facts used by the two FX reports."""
    return star.facts.filter(m.is_purchase() & F.isnotnull("amount_usd"))


def fx_transactions(star: Star) -> DataFrame:
    """List every USD purchase with its exchange rate and BRL amount."""
    columns = (
        "holder_name",
        *MONTH_COLUMNS,
        "merchant",
        "amount_usd",
        "fx_rate",
        "amount_brl",
    )
    # A sort first samples its input for range partitioning. Materialize to avoid scanning the fact table twice.
    usd_df = materialize(
        dollar_purchases(star).drop("installment_text", "source_file", "loaded_at")
    )
    return (
        star.describe(usd_df, *columns)
        .orderBy("year_no", "month_no", F.desc("amount_usd"), "transaction_id")
        .select(*columns)
    )


def fx_monthly(star: Star) -> DataFrame:
    """Aggregate USD spend by month, with the unweighted mean, minimum and maximum exchange rate."""
    return (
        star.describe(dollar_purchases(star), *MONTH_COLUMNS)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("n_purchases"),
            mean(F.sum("fx_rate"), F.count("fx_rate"), RATE).alias("avg_rate"),
            F.min("fx_rate").alias("min_rate"),
            F.max("fx_rate").alias("max_rate"),
            F.sum("amount_usd").alias("total_usd"),
            F.sum("amount_brl").alias("total_brl"),
        )
        .orderBy("year_no", "month_no")
    )


def date_bounds(star: Star) -> DataFrame:
    """Return a single row with the ``first_date`` and ``last_date`` across all facts."""
    dates_df = star.members(DATE, "calendar_date").join(
        star.cells(DATE.id).select(DATE.id).distinct(), DATE.id
    )
    return dates_df.agg(
        F.min("calendar_date").alias("first_date"),
        F.max("calendar_date").alias("last_date"),
    )


def executive_summary(star: Star) -> DataFrame:
    """Compute eleven warehouse-wide KPIs, formatted for display.

    Multiple distinct counts in one aggregation would expand every fact row, so cards and merchants are
    counted separately, each from its own column. The remaining KPIs share one pass over the other columns.
    """
    cells_df = star.cells(DATE.id, CATEGORY.id, "is_installment", "is_in_dollars")
    dated_df = join_lookup(
        cells_df, star.members(DATE, "calendar_date"), [DATE.id], "left"
    )
    cards_df, merchants_df = (
        star.cells(key).select(key) for key in (CARD.id, MERCHANT.id)
    )
    kpi_specs = [
        (
            "Período",
            dated_df,
            F.concat(F.min("calendar_date"), F.lit(" a "), F.max("calendar_date")),
        ),
        ("Total de transações", dated_df, m.n_transactions()),
        ("Total de compras (R$)", dated_df, format_brazilian_number(m.purchases())),
        ("Total de estornos (R$)", dated_df, format_brazilian_number(m.refunds())),
        ("Saldo líquido (R$)", dated_df, format_brazilian_number(m.net())),
        (
            "Ticket médio por compra (R$)",
            dated_df,
            format_brazilian_number(m.avg_ticket()),
        ),
        ("Titulares distintos", cards_df, F.count_distinct(CARD.id)),
        ("Categorias distintas", dated_df, F.count_distinct(CATEGORY.id)),
        ("Estabelecimentos distintos", merchants_df, F.count_distinct(MERCHANT.id)),
        (
            "Transações parceladas",
            dated_df,
            m.count_where(f"{m.PURCHASE} AND is_installment"),
        ),
        (
            "Transações em dólar",
            dated_df,
            m.count_where(f"{m.PURCHASE} AND is_in_dollars"),
        ),
    ]

    def compute_kpis(df: DataFrame) -> DataFrame:
        entries = (
            F.struct(
                F.lit(index).alias("place"),
                F.lit(kpi).alias("kpi"),
                value.cast("string").alias("kpi_value"),
            )
            for index, (kpi, source_df, value) in enumerate(kpi_specs)
            if source_df is df
        )
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    return (
        union_by_name(map(compute_kpis, (dated_df, cards_df, merchants_df)))
        .orderBy("place")
        .drop("place")
    )


def standard_measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, net spend, mean amount, refunds and multi-installment total, grouped on ``by``."""
    return (
        star.cells(*by, "is_split_payment")
        .groupBy(*by)
        .agg(
            m.n_transactions(),
            m.net(),
            mean(m.net(), m.n_transactions()).alias("mean_amount"),
            m.refunds(),
            m.sum_where("is_split_payment").alias("installment_total"),
        )
    )


def measure_cube(star: Star, by: Sequence[str]) -> DataFrame:
    """Compute ``standard_measures`` for every grouping set of ``by``, with nulls for rolled-up attributes.

    ``grain`` is a bitmask of the grouped attributes, with the last as the lowest bit. List the
    highest-cardinality attribute last. ``cube`` would copy every fact once per grouping set; here each
    set is rolled up from its smallest parent, and only the finest grain scans the facts.
    """
    rollup_exprs = [
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("net").cast(TOTAL).alias("net"),
        mean(F.sum("net").cast(TOTAL), F.sum("n_transactions")).alias("mean_amount"),
        *(
            F.sum(name).cast(TOTAL).alias(name)
            for name in ("refunds", "installment_total")
        ),
    ]
    bits = {name: 1 << index for index, name in enumerate(reversed(by))}
    finest_grain = sum(bits.values())
    levels = {finest_grain: materialize(standard_measures(star, by))}
    for grain in reversed(range(finest_grain)):
        parent_grain = grain | next(bits[name] for name in by if not grain & bits[name])
        levels[grain] = (
            levels[parent_grain]
            .groupBy(*(name for name in by if grain & bits[name]))
            .agg(*rollup_exprs)
        )
    cube_df = union_by_name(
        level_df.selectExpr(f"{grain} AS grain", "*")
        for grain, level_df in levels.items()
    )
    return cube_df.filter("n_transactions > 0")
