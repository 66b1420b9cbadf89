"""Constraint checks that a database would enforce on insert but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.operators.cleaning import parse_lines
from spendstar.plans.combine import union_by_name
from spendstar.plans.joins import join_derived
from spendstar.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    FAILED,
    LOAD_LOG_TABLE,
    MAX_LENGTHS,
    MERCHANT,
    PARTIAL,
    SUCCEEDED,
    WAREHOUSE_SCHEMAS,
    get_id_column,
)
from spendstar.star import Star

_MAX_LENGTH_RULES = {
    column: f"length({column}) > {limit}" for column, limit in MAX_LENGTHS.items()
}
_MALFORMED_CARD = r"card_last4 NOT RLIKE r'\A[0-9]{4}\z'"

# Each rule is a SQL predicate that is true for violating rows. A null result is not a violation.
STAGED_RULES = {
    "card_last4": f"card_last4 IS NULL OR {_MALFORMED_CARD}",
    **_MAX_LENGTH_RULES,
    "amount_brl": "abs(amount_brl) >= 10000000000",
    "amount_usd": "abs(amount_usd) >= 10000000000",
    "fx_rate": "abs(fx_rate) >= 1000000",
    "installment_numbers": "greatest(installment_no, installment_count) > 32767",
}

STORED_RULES = {
    DATE.table: {
        "range": "day_no NOT BETWEEN 1 AND 31 OR month_no NOT BETWEEN 1 AND 12"
        " OR quarter_no NOT BETWEEN 1 AND 4 OR weekday_no NOT BETWEEN 1 AND 7"
    },
    CARD.table: {"format": _MALFORMED_CARD, "length": _MAX_LENGTH_RULES["holder_name"]},
    CATEGORY.table: {"length": _MAX_LENGTH_RULES["category"]},
    MERCHANT.table: {"length": _MAX_LENGTH_RULES["merchant"]},
    FACT_TABLE: {
        "length": f"{_MAX_LENGTH_RULES['installment_text']} OR {_MAX_LENGTH_RULES['source_file']}"
    },
    LOAD_LOG_TABLE: {
        "status": f"status NOT IN ('{SUCCEEDED}', '{PARTIAL}', '{FAILED}')"
    },
}


def violates_any_rule() -> Column:
    """Return whether a staged line violates any rule."""
    return F.expr(f"({' OR '.join(STAGED_RULES.values())}) IS TRUE")


def broken_rules() -> Column:
    """Return an array with the names of the rules that a staged line violates."""
    rule_names_sql = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in STAGED_RULES.items()
    )
    return F.expr(f"array_compact(array({rule_names_sql})) AS broken_rules")


def _count_violations(
    df: DataFrame,
    rules: Mapping[str, str],
    by: Sequence[str] = (),
    checked: str = "true",
) -> DataFrame:
    """Count violations of all ``rules`` in one pass over the rows that match the ``checked`` predicate."""
    counts = (
        F.expr(f"count_if({checked} AND ({predicate}))").alias(rule)
        for rule, predicate in rules.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"count_if({checked})").alias("n_checked"), *counts)
        .unpivot([*by, "n_checked"], list(rules), "rule", "n_violations")
        .select(*by, "rule", "n_checked", "n_violations")
    )


def check_constraints(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, per group and rule, the raw lines that pass cleaning but would be rejected by a load."""
    return _count_violations(
        parse_lines(lines), STAGED_RULES, by, checked="reason IS NULL"
    )


def _find_candidate_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the ids in every 64-id block that has more rows than distinct ids.

    Ids are mostly consecutive, so this shuffles one 64-bit bitmap per block instead of every id.
    """
    ids = df.selectExpr(id_col, f"shiftright({id_col}, 6) AS block")
    n_duplicates = F.expr(
        f"count(*) - bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))) AS surplus"
    )
    return join_derived(
        ids,
        ids.groupBy("block").agg(n_duplicates).filter("surplus > 0"),
        ["block"],
        "left_semi",
    )


def _audit_table(table: str, df: DataFrame) -> DataFrame:
    """Return partial violation counts for one table: row-level rules in one pass, plus duplicate keys."""
    keys = {"primary_key": [get_id_column(table)]} | {
        "natural_key": list(d.key) for d in DIMENSIONS if d.table == table
    }
    null_key_rules = {
        rule: " OR ".join(f"{column} IS NULL" for column in key)
        for rule, key in keys.items()
    }
    candidates = (
        _find_candidate_duplicate_ids(df, get_id_column(table))
        if table == FACT_TABLE
        else df
    )
    duplicate_counts = (
        candidates.dropna(subset=key)
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .selectExpr(f"'{rule}' AS rule", "count AS n_violations")
        for rule, key in keys.items()
    )
    counts = union_by_name(
        [_count_violations(df, null_key_rules | STORED_RULES[table]), *duplicate_counts]
    )
    return counts.withColumn("table_name", F.lit(table))


def warehouse_constraint_audit(star: Star) -> DataFrame:
    """Count the rows that violate each key, range, format, length and status rule in the six stored tables.

    A row violates a key constraint if any key column is null or if another row has the same key.
    """
    return (
        union_by_name(
            _audit_table(table, star.table(table)) for table in WAREHOUSE_SCHEMAS
        )
        .groupBy("table_name", "rule")
        .agg(
            F.sum("n_checked").alias("n_checked"),
            F.sum("n_violations").alias("n_violations"),
        )
    )
