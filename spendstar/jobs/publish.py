"""Compute and publish all reports, or all dashboard data, from a single warehouse snapshot.

The output folder is a ``TableStore``. A rerun replaces all results atomically, so readers never see
a mix of results from different runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import audits, panels, reports
from spendstar.operators.selection import apply_selection, filter_options
from spendstar.plans.combine import run_concurrently
from spendstar.plans.staging import materialize, scratch_scope
from spendstar.sources.store import TableStore
from spendstar.star import MONTH_COLUMNS, Star

ANALYTICS = (
    audits.table_row_counts,
    audits.orphan_keys,
    audits.source_file_summary,
    audits.refund_check,
    reports.spend_by_card,
    reports.spend_by_card_month,
    reports.top_categories,
    reports.category_by_card,
    reports.monthly_totals,
    reports.month_over_month,
    reports.card_kpis,
    reports.monthly_holder_rank,
    reports.top_merchants,
    reports.merchant_by_holder,
    reports.payment_mix,
    reports.installments_by_holder,
    reports.spend_by_weekday,
    reports.weekend_vs_weekday,
    reports.refunds_by_card,
    reports.refunds_by_category,
    reports.monthly_refund_impact,
    reports.fx_transactions,
    reports.fx_monthly,
    reports.executive_summary,
)

PANELS = (
    panels.panel_kpis,
    panels.panel_monthly,
    panels.panel_top_categories,
    panels.panel_cards,
    panels.panel_payment_mix,
    panels.panel_top_merchants,
    panels.panel_weekday,
    panels.panel_card_month_matrix,
    panels.panel_refunds_by_card,
    panels.panel_refunds_by_category,
    panels.panel_transactions,
)


def _publish(
    spark: SparkSession, output: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> TableStore:
    def write_table(name: str) -> None:
        txn.replace(name, builders[name]())

    with TableStore.open(spark, output).draft() as txn:
        run_concurrently(spark, (partial(write_table, name) for name in builders))
        return txn.commit()


def run_analytics(star: Star, output: str) -> TableStore:
    """Write the four audits and twenty reports to ``output``, each as a table named after its function.

    All but three are computed from four rollups and one extract, which avoids rescanning the fact table for each.
    """
    with scratch_scope():
        star = star.with_rollups(
            ["date_id", "category_id", "is_installment", "is_in_dollars"],
            ["card_id", "is_installment"],
            ["merchant_id"],
            ["card_id", *MONTH_COLUMNS],
        )
        usd_star = star.with_facts(materialize(reports.dollar_purchases(star)))
        sources = dict.fromkeys(ANALYTICS, star) | dict.fromkeys(
            [reports.fx_transactions, reports.fx_monthly], usd_star
        )
        return _publish(
            star.spark,
            output,
            {report.__name__: partial(report, sources[report]) for report in ANALYTICS},
        )


def refresh_dashboard(star: Star, selections: DataFrame, output: str) -> TableStore:
    """Write the filter options and the eleven panels for every selection to ``output``.

    The fact table is scanned six times: for three rollups, the merchants, the latest facts and the date range.
    """
    with scratch_scope():
        selected = apply_selection(star, selections).with_rollups()
        builders = {panel.__name__: partial(panel, selected) for panel in PANELS}
        return _publish(
            star.spark,
            output,
            {"filter_options": partial(filter_options, star), **builders},
        )
