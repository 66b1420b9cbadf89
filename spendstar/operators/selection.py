"""Dashboard filter options and fact filtering by selection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendstar.functions.measures import is_refund
from spendstar.functions.text import card_label
from spendstar.operators.reports import date_bounds
from spendstar.plans.combine import union_by_name, run_concurrently
from spendstar.plans.joins import fits_broadcast, join_lookup
from spendstar.plans.ordering import add_global_row_number
from spendstar.plans.rollup import to_rollup_cells, aggregate_cells
from spendstar.plans.staging import materialize, materialize_with_metrics
from spendstar.schema import CARD, CATEGORY, DATE, MERCHANT, TABLE_SCHEMAS
from spendstar.star import Star, get_dimension_attributes

# Date ranges are joined to the date dimension on year. Clamping years to these bounds limits how many
# rows an open-ended range explodes into, without dropping any dates.
_FIRST_YEAR, _LAST_YEAR = 1990, 2060
_MAX_IN_LIST_DATES = 366
_DAY_GRAIN = (
    "calendar_date",
    "year_month",
    "weekday_no",
    "day_name",
    "category",
    "is_installment",
)


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values. Empty lists and missing dates apply no filter; dates are inclusive."""

    card_labels: Sequence[str] = ()
    categories: Sequence[str] = ()
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    top_n: int | None = None


def selections_table(
    spark: SparkSession, selections: Mapping[int, Selection]
) -> DataFrame:
    """Convert selections keyed by id into the DataFrame that ``apply_selection`` expects."""
    rows = [
        {"selection_id": selection_id, **asdict(selection)}
        for selection_id, selection in selections.items()
    ]
    schema = TABLE_SCHEMAS["dashboard_selections"]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def card_options(star: Star) -> DataFrame:
    """Return all cards, including unused ones, labeled and numbered by holder and last four digits."""
    numbered = add_global_row_number(
        star.table(CARD.table), [*CARD.key, CARD.id], "option_no"
    )
    return numbered.withColumn("card_label", card_label())


def category_options(star: Star) -> DataFrame:
    """Return all categories, including unused ones, numbered in name order."""
    return add_global_row_number(
        star.table(CATEGORY.table), [*CATEGORY.key, CATEGORY.id], "option_no"
    )


def filter_options(star: Star) -> DataFrame:
    """Return all filter options, with ``kind`` set to card, category or period (the first and last date)."""
    cards, categories = run_concurrently(
        star.spark, [partial(card_options, star), partial(category_options, star)]
    )
    unpivot_sql = (
        "stack(2, 1L, string(first_date), 2L, string(last_date)) AS (option_no, label)"
    )
    return union_by_name(
        [
            cards.selectExpr(
                "'card' AS kind",
                "option_no",
                "card_id AS option_id",
                "card_label AS label",
            ),
            categories.selectExpr(
                "'category' AS kind",
                "option_no",
                "category_id AS option_id",
                "category AS label",
            ),
            date_bounds(star).selectExpr("'period' AS kind", unpivot_sql),
        ]
    )


def _build_selection_join_keys(star: Star, selections: DataFrame) -> DataFrame:
    """Expand each selection into the keys used to join it to facts.

    A selection with a card filter is keyed by those card ids; any other is keyed by the date ids in
    its date range. Each fact then joins on its card id and date id, so it is compared only with
    relevant selections, regardless of the total number of selections.
    """

    def clamp_year(date: Column) -> Column:
        return F.least(F.greatest(F.year(date), F.lit(_FIRST_YEAR)), F.lit(_LAST_YEAR))

    has_card_filter = F.expr("coalesce(size(card_labels), 0) > 0")
    filter_cols = ("selection_id", "categories", "date_from", "date_to")
    by_card = (
        selections.select(
            *filter_cols, F.explode(F.array_distinct("card_labels")).alias("card_label")
        )
        .join(star.members(CARD, "card_label"), "card_label")
        .selectExpr("true AS by_card", "card_id AS filed_under", *filter_cols)
    )
    last_year = F.when(F.isnull("date_to"), _LAST_YEAR).otherwise(
        clamp_year(F.col("date_to"))
    )
    by_date = (
        selections.where(~has_card_filter)
        .select(
            *filter_cols,
            F.explode(F.sequence(clamp_year(F.col("date_from")), last_year)).alias(
                "year"
            ),
        )
        .join(
            star.members(DATE, "calendar_date").withColumn(
                "year", clamp_year(F.col("calendar_date"))
            ),
            "year",
        )
        .where(_in_period())
        .selectExpr("false AS by_card", "date_id AS filed_under", *filter_cols)
    )
    return by_card.union(by_date)


def _in_period() -> Column:
    return F.expr(
        "calendar_date BETWEEN coalesce(date_from, calendar_date) AND coalesce(date_to, calendar_date)"
    )


def _date_id_filter(date_ids: Sequence[int]) -> Column:
    """Build a predicate that matches all of ``date_ids``, and possibly other ids in their range.

    Ids are assigned in load order, so one mistyped date in an old load can make a month's id range
    span the entire history. Short periods therefore also get an explicit IN list.
    """
    in_range = F.col(DATE.id).between(
        min(date_ids, default=None), max(date_ids, default=None)
    )
    if not 0 < len(date_ids) <= _MAX_IN_LIST_DATES:
        return in_range
    return in_range & F.expr(f"{DATE.id} IN ({', '.join(map(str, date_ids))})")


@dataclass(frozen=True)
class SelectedFacts:
    """Facts matched to any number of selections in a single scan. A fact may match several selections.

    Facts whose date, card or category is missing from its dimension are excluded. The exception is
    ``refunds_by``, which joins the category only when requested and ignores the category filter.

    Create instances with ``apply_selection``. ``routes`` is the output of ``_build_selection_join_keys``, and
    ``candidates`` holds the facts prefiltered on those keys. ``with_rollups`` populates the optional fields.
    """

    star: Star
    selections: DataFrame
    routes: DataFrame
    candidates: DataFrame
    unknown_cards: DataFrame | None = None
    by_day: DataFrame | None = None
    by_card: DataFrame | None = None
    refunds: DataFrame | None = None

    def rows(self, *columns: str, few: bool = False) -> DataFrame:
        """Return one row per selection and fact, with ``selection_id`` and the given fact or dimension columns.

        Joining a large dimension reads the matched rows twice. Set ``few`` to materialize them instead,
        which is cheaper for small results.
        """
        matched = self._match(self._of_known_cards(self.candidates, columns), columns)
        if few and not all(
            fits_broadcast(self.star.table(dimension.table))
            for dimension in (CARD, MERCHANT)
        ):
            matched = materialize(matched)
        return self.star.describe(matched, *columns).select("selection_id", *columns)

    def cells(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return rollup cells like ``Star.cells``, with an added ``selection_id`` column."""
        where = F.lit(True) if where is None else where
        if self.by_day is not None and set(columns) <= set(_DAY_GRAIN):
            cells = self.by_day.where(where)
        elif self.by_card is not None and set(columns) - {"year_month"} == {
            "card_label"
        }:
            cells = self.by_card.where(where)
        else:
            cells = self._match(
                self._of_known_cards(
                    to_rollup_cells(self.candidates).where(where), columns
                ),
                columns,
            )
        return self.star.describe_cells(cells, "selection_id", *columns)

    def group_by(self, *columns: str, where: Column | None = None) -> GroupedData:
        """Group the facts by ``selection_id`` and ``columns``."""
        return self.cells(*columns, where=where).groupBy("selection_id", *columns)

    def refunds_by(self, column: str) -> GroupedData:
        """Group refunds by ``selection_id`` and a card or category attribute, ignoring the category filter."""
        refunds = (
            to_rollup_cells(self.candidates).where(is_refund())
            if self.refunds is None
            else self.refunds
        )
        cells = self._match(
            self._of_known_cards(refunds, [column]), [column], any_category=True
        )
        return self.star.describe_cells(cells, "selection_id", column).groupBy(
            "selection_id", column
        )

    def with_rollups(self) -> SelectedFacts:
        """Return a copy with materialized card, daily and refund rollups for all dashboard panels to share."""
        cells, id_cols = to_rollup_cells(self.candidates), [
            CARD.id,
            DATE.id,
            CATEGORY.id,
        ]
        by_card = aggregate_cells(
            self._match(cells, ["year_month"]), ["selection_id", CARD.id, "year_month"]
        )
        writes = (
            partial(materialize, rollup)
            for rollup in (by_card, aggregate_cells(cells.where(is_refund()), id_cols))
        )
        by_card, refunds = run_concurrently(self.star.spark, writes)
        result = replace(self, by_card=by_card, refunds=refunds)
        if not fits_broadcast(cards := self.star.members(CARD)):
            used_card_ids = (
                by_card.select(CARD.id).union(refunds.select(CARD.id)).distinct()
            )
            result = replace(
                result,
                unknown_cards=materialize(
                    used_card_ids.join(cards, CARD.id, "left_anti")
                ),
            )

        # Cards that appear in no card filter can be aggregated together before the join fans cells out to selections.
        selected_cards = (
            self.routes.where("by_card")
            .selectExpr("filed_under AS card_id", "filed_under AS named")
            .distinct()
        )
        cells = join_lookup(
            result._of_known_cards(cells, ()), selected_cards, [CARD.id], "left"
        ).withColumn(CARD.id, F.col("named"))
        by_day = self._match(
            aggregate_cells(cells, [*id_cols, "is_installment"]), _DAY_GRAIN
        )
        return replace(
            result,
            by_day=materialize(aggregate_cells(by_day, ["selection_id", *_DAY_GRAIN])),
        )

    def most_facts_per_day(self) -> DataFrame:
        """Return an upper bound ``n`` on the fact count per selection and date, without joining large dimensions."""
        cells = (
            self._match(to_rollup_cells(self.candidates), ())
            if self.by_day is None
            else self.by_day
        )
        return cells.groupBy("selection_id", "calendar_date").agg(
            F.sum("n_facts").alias("n")
        )

    def _of_known_cards(self, facts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Drop facts with orphaned card ids, unless the dimension join for ``columns`` will drop them anyway."""
        if get_dimension_attributes(CARD, columns):
            return facts
        if self.unknown_cards is not None:
            return join_lookup(facts, self.unknown_cards, [CARD.id], "left_anti")
        return self.star.flag_orphans(facts, CARD).where("NOT lacks_card_id")

    def _match(
        self, facts: DataFrame, columns: Sequence[str], any_category: bool = False
    ) -> DataFrame:
        """Join facts to matching selections. Card and merchant joins are deferred until after any aggregation."""
        required_cols = (
            ["calendar_date"] if any_category else ["calendar_date", "category"]
        )
        enriched = self.star.describe(
            facts,
            *dict.fromkeys([*required_cols, *get_dimension_attributes(DATE, columns)]),
        )
        # One integer join key is twice as fast as a pair. Bitwise NOT keeps card ids from colliding with date ids.
        keyed_facts = enriched.selectExpr(
            "*", "posexplode(array(~card_id, date_id)) AS (tried, route)"
        )
        selection_keys = self.routes.withColumn(
            "route", F.expr("if(by_card, ~filed_under, filed_under)")
        )
        matched = (
            join_lookup(keyed_facts, selection_keys, ["route"])
            .where("if(by_card, tried = 0, tried = 1)")
            .where(_in_period())
        )
        if any_category:
            return matched
        return matched.where(
            "coalesce(size(categories), 0) <= 0 OR array_contains(categories, category)"
        )


def apply_selection(star: Star, selections: DataFrame | Selection) -> SelectedFacts:
    """Filter facts by each row of a selections table, or by a single ``Selection``, which is assigned id 1."""
    if isinstance(selections, Selection):
        selections = selections_table(star.spark, {1: selections})
    card_id = F.expr("if(by_card, filed_under, NULL)")
    date_id = F.expr("if(by_card, NULL, filed_under)")
    selection_keys, metrics = materialize_with_metrics(
        _build_selection_join_keys(star, selections),
        first_card=F.min(card_id),
        last_card=F.max(card_id),
        dates=F.collect_set(date_id),
    )
    # This predicate is pushed down to the scan, so a dashboard on recent months skips files from older loads.
    scan_filter = F.col(CARD.id).between(
        metrics["first_card"], metrics["last_card"]
    ) | _date_id_filter(metrics["dates"])
    return SelectedFacts(
        star, selections, selection_keys, star.facts.where(scan_filter)
    )
