"""The star schema (a fact table and four dimensions) read by audits, reports and dashboard panels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spendstar.functions.calendar import year_month
from spendstar.functions.text import card_label
from spendstar.plans.combine import run_concurrently
from spendstar.plans.joins import fits_broadcast, join_lookups
from spendstar.plans.rollup import to_rollup_cells, aggregate_cells
from spendstar.plans.staging import materialize
from spendstar.schema import (
    CARD,
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    TABLE_SCHEMAS,
    Dimension,
)
from spendstar.sources.tables import read_table

MONTH_COLUMNS = ("year_no", "month_no", "month_name")

_DERIVED_ATTRIBUTES = {
    "year_month": (DATE, partial(year_month, "calendar_date")),
    "card_label": (CARD, card_label),
}
_DIMENSION_BY_ATTRIBUTE = {
    **{
        name: dimension
        for dimension in DIMENSIONS
        for name in TABLE_SCHEMAS[dimension.table].names[1:]
    },
    **{name: dimension for name, (dimension, _) in _DERIVED_ATTRIBUTES.items()},
}


def get_dimension_attributes(dimension: Dimension, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are attributes of ``dimension``."""
    return [name for name in columns if _DIMENSION_BY_ATTRIBUTE.get(name) == dimension]


def _rollup_covers(rollup: DataFrame, columns: Sequence[str]) -> bool:
    """Check that a rollup has ``columns`` or their ids, with no extra dimension join that could drop facts."""
    rollup_columns = rollup.columns
    joined_dims, required_dims = (
        {
            _DIMENSION_BY_ATTRIBUTE[name]
            for name in names
            if name in _DIMENSION_BY_ATTRIBUTE
        }
        for names in (rollup_columns, columns)
    )
    required_keys = (
        _DIMENSION_BY_ATTRIBUTE[name].id if name in _DIMENSION_BY_ATTRIBUTE else name
        for name in columns
        if name not in rollup_columns
    )
    return joined_dims <= required_dims and all(
        name in rollup_columns for name in required_keys
    )


class Star:
    """A snapshot of the star schema, backed by a function that maps table names to DataFrames.

    Callers request dimension attributes by name, including the derived ``year_month`` and
    ``card_label``. Only the required dimensions are joined. These are inner joins, so facts
    without a matching dimension row are dropped.
    """

    def __init__(
        self,
        table_reader: Callable[[str], DataFrame],
        rollups: Sequence[DataFrame] = (),
    ):
        self.table = cache(table_reader)
        self._rollups = rollups

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star schema from the ``<table>.parquet`` entries in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @property
    def facts(self) -> DataFrame:
        """The fact table."""
        return self.table(FACT_TABLE)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.facts.sparkSession

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Select the id and the given attributes from a dimension table."""
        columns = (
            (
                _DERIVED_ATTRIBUTES[name][1]().alias(name)
                if name in _DERIVED_ATTRIBUTES
                else name
            )
            for name in attributes
        )
        return self.table(dimension.table).select(dimension.id, *columns)

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add any missing ``columns`` to ``df`` by joining dimensions on its foreign keys."""
        return join_lookups(df, self._tables_for(df, columns))

    def flag_orphans(self, facts: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Add a ``lacks_<id>`` column per dimension that flags facts with no matching dimension row.

        For a large dimension, the distinct foreign keys are anti-joined against it first. Few are
        unmatched, so they can nearly always be broadcast even though the dimension cannot.
        """
        lookups, flags = [], {}
        for dimension in dimensions:
            ids = self.members(dimension)
            flag_col = f"lacks_{dimension.id}"
            use_orphan_ids = not fits_broadcast(ids)
            if use_orphan_ids:
                ids = materialize(
                    facts.select(dimension.id)
                    .distinct()
                    .join(ids, dimension.id, "left_anti")
                )
            lookups.append(
                (ids.withColumn(flag_col, F.lit(use_orphan_ids)), [dimension.id])
            )
            flags[flag_col] = F.coalesce(flag_col, F.lit(not use_orphan_ids))
        return join_lookups(facts, lookups, "left").withColumns(flags)

    def describe_cells(self, cells: DataFrame, *columns: str) -> DataFrame:
        """Add dimension attributes, like ``describe``, to cells that will be grouped by some of ``columns``.

        Small dimensions are broadcast-joined during the scan. Before joining a large one, the cells are
        pre-aggregated by its join key, which shuffles one row per dimension member instead of one per fact.
        """
        small_lookups, large_lookups = [], []
        for lookup_df, keys in self._tables_for(cells, columns):
            (small_lookups if fits_broadcast(lookup_df) else large_lookups).append(
                (lookup_df, keys)
            )
        cells = join_lookups(cells, small_lookups)
        if not large_lookups:
            return cells
        join_keys = [keys[0] for _, keys in large_lookups]
        cells = aggregate_cells(
            cells, [*(name for name in columns if name in cells.columns), *join_keys]
        )
        if len(large_lookups) == 1:
            return cells.join(*large_lookups[0])
        # A popular merchant still has one cell per card, so this join is skewed and needs salting.
        return join_lookups(materialize(cells), large_lookups)

    def cells(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return rollup cells with ``columns``. ``where`` may filter on the sign of the amount."""
        cells = next(
            (rollup for rollup in self._rollups if _rollup_covers(rollup, columns)),
            None,
        )
        if cells is None:
            cells = to_rollup_cells(self.facts)
        return self.describe_cells(
            cells if where is None else cells.filter(where), *columns
        )

    def group_by(self, *columns: str, where: Column | None = None) -> GroupedData:
        """Group the facts by ``columns`` for aggregation with ``spendstar.functions.measures``."""
        return self.cells(*columns, where=where).groupBy(*columns)

    def with_rollups(self, *grains: Sequence[str]) -> Star:
        """Return a copy with one materialized rollup per grain, for reuse across reports."""
        writes = (
            partial(materialize, aggregate_cells(self.cells(*grain), grain))
            for grain in grains
        )
        return Star(self.table, run_concurrently(self.spark, writes))

    def with_facts(self, facts: DataFrame) -> Star:
        """Return a copy with the same dimensions and a different fact table, such as a materialized subset."""
        return Star(lambda table: facts if table == FACT_TABLE else self.table(table))

    def _tables_for(
        self, df: DataFrame, columns: Iterable[str]
    ) -> list[tuple[DataFrame, list[str]]]:
        attributes_by_dimension: dict[Dimension, list[str]] = {}
        for name in columns:
            if name not in df.columns:
                attributes_by_dimension.setdefault(
                    _DIMENSION_BY_ATTRIBUTE[name], []
                ).append(name)
        return [
            (self.members(dimension, *names), [dimension.id])
            for dimension, names in attributes_by_dimension.items()
        ]
