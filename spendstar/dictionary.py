"""Data dictionary with the description and lineage of each warehouse column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.schema import (
    CARD,
    CATEGORY,
    DATE,
    FACT_TABLE,
    LOAD_LOG_TABLE,
    MERCHANT,
    UNKNOWN_CATEGORY,
    UNKNOWN_MERCHANT,
)


@dataclass(frozen=True)
class ColumnDoc:
    """Documentation for a column. ``raw_field`` is the raw statement field it is cleaned or derived from."""

    meaning: str
    raw_field: str | None = None
    required: bool = True


_SURROGATE_KEY_DOC = ColumnDoc(
    "Identifies the row. It never changes, and its value means nothing."
)

COLUMN_DOCS = {
    DATE.table: {
        "date_id": _SURROGATE_KEY_DOC,
        "calendar_date": ColumnDoc(
            "A day of purchase. Days that no line names have no row.",
            "purchase_date_text",
        ),
        "day_no": ColumnDoc("The day within its month.", "purchase_date_text"),
        "month_no": ColumnDoc("The month, with January as 1.", "purchase_date_text"),
        "month_name": ColumnDoc("The month in Portuguese.", "purchase_date_text"),
        "quarter_no": ColumnDoc(
            "The quarter of the calendar year.", "purchase_date_text"
        ),
        "year_no": ColumnDoc("The calendar year.", "purchase_date_text"),
        "weekday_no": ColumnDoc(
            "The day of the week, from Monday as 1 to Sunday as 7.",
            "purchase_date_text",
        ),
        "day_name": ColumnDoc(
            "The day of the week in Portuguese.", "purchase_date_text"
        ),
        "is_weekend": ColumnDoc(
            "Whether it is a weekend day. Holidays don't count.", "purchase_date_text"
        ),
    },
    CARD.table: {
        "card_id": _SURROGATE_KEY_DOC,
        "holder_name": ColumnDoc(
            "The name on the card, in title case. A holder may have many cards.",
            "holder_name",
        ),
        "card_last4": ColumnDoc(
            "How the card's number ends. It is unique only within a holder.",
            "card_last4",
        ),
    },
    CATEGORY.table: {
        "category_id": _SURROGATE_KEY_DOC,
        "category": ColumnDoc(
            f"The trade as the issuer prints it, or {UNKNOWN_CATEGORY}.", "category"
        ),
    },
    MERCHANT.table: {
        "merchant_id": _SURROGATE_KEY_DOC,
        "merchant": ColumnDoc(
            f"One spelling of a business as it is printed, or {UNKNOWN_MERCHANT}.",
            "merchant",
        ),
    },
    FACT_TABLE: {
        "transaction_id": _SURROGATE_KEY_DOC,
        "date_id": ColumnDoc(
            "The day of the purchase, which all its installments share.",
            "purchase_date_text",
        ),
        "card_id": ColumnDoc(
            "The card that was charged, found by its holder and ending.", "card_last4"
        ),
        "category_id": ColumnDoc("The category printed on this line.", "category"),
        "merchant_id": ColumnDoc("The merchant printed on this line.", "merchant"),
        "amount_brl": ColumnDoc(
            "Reais billed. Refunds, credits and bill payments are below zero.",
            "amount_brl_text",
        ),
        "amount_usd": ColumnDoc(
            "Dollars of a foreign charge. Totals never use it.",
            "amount_usd_text",
            required=False,
        ),
        "fx_rate": ColumnDoc(
            "Reais per dollar. It may come without the dollars.",
            "fx_rate_text",
            required=False,
        ),
        "installment_text": ColumnDoc(
            "The installment as printed, such as 2/10.",
            "installment_text",
            required=False,
        ),
        "installment_no": ColumnDoc(
            "Its place in its plan; null if paid at once.",
            "installment_text",
            required=False,
        ),
        "installment_count": ColumnDoc(
            "The plan's length; null if paid at once.",
            "installment_text",
            required=False,
        ),
        "source_file": ColumnDoc(
            "The name of the statement that billed it.", required=False
        ),
        "loaded_at": ColumnDoc(
            "When it was stored, in UTC. All facts of a run share one value."
        ),
    },
    LOAD_LOG_TABLE: {
        "load_id": _SURROGATE_KEY_DOC,
        "source_name": ColumnDoc("The kind of run."),
        "rows_read": ColumnDoc(
            "Lines that survived cleaning, or all lines if the run had a quarantine.",
            required=False,
        ),
        "rows_loaded": ColumnDoc("Facts that the run added.", required=False),
        "rows_rejected": ColumnDoc("Lines read that gave no fact.", required=False),
        "started_at": ColumnDoc("When the run began, in UTC.", required=False),
        "finished_at": ColumnDoc("When the run ended, in UTC.", required=False),
        "status": ColumnDoc(
            "SUCESSO if all lines read were loaded, PARCIAL if not, ERRO if it failed.",
            required=False,
        ),
        "note": ColumnDoc("Why the run failed.", required=False),
    },
}


def with_column_comments(df: DataFrame, table: str) -> DataFrame:
    """Attach the column descriptions for ``table`` as comment metadata, so that SQL ``DESCRIBE`` shows them."""
    column_docs = COLUMN_DOCS.get(table, {})
    return df.select(
        *(
            (
                F.col(c).alias(c, metadata={"comment": column_docs[c].meaning})
                if c in column_docs
                else c
            )
            for c in df.columns
        )
    )
