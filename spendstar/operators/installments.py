"""Installment plans. Each installment is a fact row on a later statement, with the original purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.calendar import format_month_index
from spendstar.functions.measures import is_purchase
from spendstar.operators.billing import source_file_prefix, with_statement_month
from spendstar.schema import TOTAL


def installment_plans(facts_df: DataFrame) -> DataFrame:
    """Group installments into plans and count the missing, duplicate and remaining installments."""
    return (
        facts_df.filter(is_purchase())
        .filter(
            "installment_count >= 2 AND installment_no BETWEEN 1 AND installment_count"
        )
        .groupBy("card_id", "merchant_id", "date_id", "installment_count")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("amount_brl").alias("billed"),
            F.min("installment_no").alias("first_no"),
            F.max("installment_no").alias("last_no"),
            F.count_distinct("installment_no").alias("n_numbers"),
        )
        .selectExpr(
            "* EXCEPT (n_numbers)",
            "int(last_no - first_no + 1 - n_numbers) AS n_missing",
            "n_lines - n_numbers AS n_repeated",
            "int(installment_count - last_no) AS n_remaining",
        )
    )


def future_installments(facts_df: DataFrame) -> DataFrame:
    """Project the amount due per card and future month for the open plans on the latest statements.

    The statement month is parsed from the file name. The latest month is collected first so the main
    scan can filter on a literal prefix and use Parquet statistics to skip all older loads.
    """
    latest = (
        with_statement_month(facts_df.select(source_file_prefix()).distinct())
        .orderBy(F.desc("month"))
        .first()
    )
    open_plans_df = (
        facts_df.filter(
            F.col("source_file").startswith(latest.prefix) if latest else F.lit(False)
        )
        .filter(is_purchase())
        .filter("installment_no >= 1 AND installment_no < installment_count")
        .groupBy(
            "card_id", F.expr("int(installment_count) - installment_no AS months_left")
        )
        .agg(F.count("*").alias("n"), F.sum("amount_brl").alias("amount"))
    )
    return (
        open_plans_df.withColumn("ahead", F.expr("explode(sequence(1, months_left))"))
        .groupBy("card_id", "ahead")
        .agg(
            F.sum("n").alias("n_installments"),
            F.sum("amount").cast(TOTAL).alias("amount_due"),
        )
        .withColumn(
            "due_month",
            format_month_index(F.col("ahead") + (latest.month if latest else 0)),
        )
        .select("card_id", "due_month", "n_installments", "amount_due")
    )
