"""Schemas for the warehouse and input tables.

A *card* is the pair (``holder_name``, ``card_last4``); a *holder* is the name alone. A *purchase*
has a positive ``amount_brl`` and a *refund* a negative one; a zero amount is neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_SHORT = ShortType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()

AMOUNT = DecimalType(12, 2)
RATE = DecimalType(10, 4)
TOTAL = DecimalType(22, 2)
SHARE = DecimalType(5, 2)

# Staging decimals have higher precision than stored ones, so out-of-range values are detected rather than lost.
STAGED_AMOUNT = DecimalType(24, 2)
STAGED_RATE = DecimalType(26, 4)
STAGED_TOTAL = DecimalType(34, 2)

UNKNOWN_CATEGORY = "Não Categorizado"
UNKNOWN_MERCHANT = "Não Informado"

# Load run statuses: all lines loaded, some lines rejected, nothing loaded.
SUCCEEDED = "SUCESSO"
PARTIAL = "PARCIAL"
FAILED = "ERRO"

# Maximum string length, in code points, that the warehouse accepts in each column.
MAX_LENGTHS = {
    "holder_name": 100,
    "category": 150,
    "merchant": 255,
    "installment_text": 10,
    "source_file": 50,
}

# The nine fields of a statement line, in file order.
RAW_FIELDS = (
    "purchase_date_text",
    "holder_name",
    "card_last4",
    "category",
    "merchant",
    "installment_text",
    "amount_usd_text",
    "fx_rate_text",
    "amount_brl_text",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key and its natural key columns in the warehouse and in staging."""

    table: str
    id: str
    key: tuple[str, ...]
    staged_key: tuple[str, ...]


DATE = Dimension("dim_date", "date_id", ("calendar_date",), ("purchase_date",))
CARD = Dimension(
    "dim_card", "card_id", ("holder_name", "card_last4"), ("holder_name", "card_last4")
)
CATEGORY = Dimension("dim_category", "category_id", ("category",), ("category",))
MERCHANT = Dimension("dim_merchant", "merchant_id", ("merchant",), ("merchant",))
DIMENSIONS = (DATE, CARD, CATEGORY, MERCHANT)

FACT_TABLE = "fact_transaction"
LOAD_LOG_TABLE = "load_log"
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A cleaned line, before its natural keys are resolved to surrogate keys.
STAGED_LINE_SCHEMA = _build_schema(
    purchase_date=_DATE,
    holder_name=_TEXT,
    card_last4=_TEXT,
    category=_TEXT,
    merchant=_TEXT,
    amount_brl=STAGED_AMOUNT,
    amount_usd=STAGED_AMOUNT,
    fx_rate=STAGED_RATE,
    installment_text=_TEXT,
    installment_no=IntegerType(),
    installment_count=IntegerType(),
    source_file=_TEXT,
)
STAGED_COLUMNS = tuple(STAGED_LINE_SCHEMA.names)

WAREHOUSE_SCHEMAS = {
    DATE.table: _build_schema(
        date_id=_LONG,
        calendar_date=_DATE,
        day_no=_SHORT,
        month_no=_SHORT,
        month_name=_TEXT,
        quarter_no=_SHORT,
        year_no=_SHORT,
        weekday_no=_SHORT,
        day_name=_TEXT,
        is_weekend=BooleanType(),
    ),
    CARD.table: _build_schema(card_id=_LONG, holder_name=_TEXT, card_last4=_TEXT),
    CATEGORY.table: _build_schema(category_id=_LONG, category=_TEXT),
    MERCHANT.table: _build_schema(merchant_id=_LONG, merchant=_TEXT),
    FACT_TABLE: _build_schema(
        transaction_id=_LONG,
        date_id=_LONG,
        card_id=_LONG,
        category_id=_LONG,
        merchant_id=_LONG,
        amount_brl=AMOUNT,
        amount_usd=AMOUNT,
        fx_rate=RATE,
        installment_text=_TEXT,
        installment_no=_SHORT,
        installment_count=_SHORT,
        source_file=_TEXT,
        loaded_at=_TIME,
    ),
    LOAD_LOG_TABLE: _build_schema(
        load_id=_LONG,
        source_name=_TEXT,
        rows_read=_LONG,
        rows_loaded=_LONG,
        rows_rejected=_LONG,
        started_at=_TIME,
        finished_at=_TIME,
        status=_TEXT,
        note=_TEXT,
    ),
}

INPUT_SCHEMAS = {
    "statement_files": _build_schema(file_name=_TEXT, received_at=_TIME, content=_TEXT),
    "statement_lines": _build_schema(
        source_file=_TEXT,
        delivery_date=_DATE,
        received_at=_TIME,
        **dict.fromkeys(RAW_FIELDS, _TEXT),
    ),
    "dashboard_selections": _build_schema(
        selection_id=_LONG,
        card_labels=ArrayType(_TEXT),
        categories=ArrayType(_TEXT),
        date_from=_DATE,
        date_to=_DATE,
        top_n=IntegerType(),
    ),
}

TABLE_SCHEMAS = WAREHOUSE_SCHEMAS | INPUT_SCHEMAS


def get_id_column(table: str) -> str:
    """Return the primary key of a warehouse table, which is always its first column."""
    return WAREHOUSE_SCHEMAS[table].names[0]
