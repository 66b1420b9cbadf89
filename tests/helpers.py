"""Builders for small test tables and statements. All people, cards and merchants in the tests are fictional."""

import datetime as dt
import inspect
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema

from spendstar.functions.calendar import DAY_NAMES, MONTH_NAMES
from spendstar.queries.catalog import QUERIES
from spendstar.schema import TABLE_SCHEMAS
from spendstar.sources.statements import HEADER
from spendstar.star import Star

HEADER_LINE = ";".join(HEADER)
BASE_DATE = dt.date(2025, 1, 1)
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of ``table`` from dicts. Missing keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, ())), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def get_reference_sql(query_name):
    """Return the DuckDB reference SQL defined in a query's module, or None."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_tuples(data):
    """Convert a DataFrame or Arrow table to a list of tuples, preserving row order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_comparable_tuples(data):
    """Return ``to_tuples(data)`` with floats formatted to ten significant digits. Decimals stay exact."""
    return [
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in to_tuples(data)
    ]


def texts(data):
    """Format each row as a pipe-delimited string for comparison with expected results."""
    return [" | ".join(map(str, row)) for row in to_tuples(data)]


def make_line(**overrides):
    """Build a raw statement line from valid defaults and any ``overrides``."""
    return {
        "source_file": "Fatura_2026-03-10.csv",
        "delivery_date": dt.date(2026, 3, 31),
        "received_at": dt.datetime(2026, 3, 10, 12),
        "purchase_date_text": "01/03/2026",
        "holder_name": "ANA LIMA",
        "card_last4": "1234",
        "category": "Mercado",
        "merchant": "LOJA A",
        "installment_text": "Única",
        "amount_usd_text": "0",
        "fx_rate_text": "0",
        "amount_brl_text": "10,00",
    } | overrides


def make_fact(transaction_id, amount, **overrides):
    """Build a fact row. Card, category and merchant ids default to 1; ``date_id`` is days since ``BASE_DATE``."""
    ids = {
        "transaction_id": transaction_id,
        "date_id": 0,
        "card_id": 1,
        "category_id": 1,
        "merchant_id": 1,
    }
    return (
        ids
        | {"amount_brl": Decimal(amount), "loaded_at": dt.datetime(2025, 6, 1)}
        | overrides
    )


def make_date_row(date_id, date):
    """Build a date dimension row."""
    return {
        "date_id": date_id,
        "calendar_date": date,
        "day_no": date.day,
        "month_no": date.month,
        "month_name": MONTH_NAMES[date.month - 1],
        "quarter_no": (date.month + 2) // 3,
        "year_no": date.year,
        "weekday_no": date.isoweekday(),
        "day_name": DAY_NAMES[date.weekday()],
        "is_weekend": date.isoweekday() > 5,
    }


def make_star_schema(spark, facts, **tables):
    """Build a star schema from ``facts``. Omitted dimensions get one row per referenced id."""

    def get_distinct_ids(column):
        return sorted({row[column] for row in facts})

    tables = {
        "fact_transaction": facts,
        "dim_date": [
            make_date_row(i, BASE_DATE + dt.timedelta(i))
            for i in get_distinct_ids("date_id")
        ],
        "dim_card": [
            {"card_id": i, "holder_name": f"Holder {i}", "card_last4": "0001"}
            for i in get_distinct_ids("card_id")
        ],
        "dim_category": [
            {"category_id": i, "category": f"Category {i}"}
            for i in get_distinct_ids("category_id")
        ],
        "dim_merchant": [
            {"merchant_id": i, "merchant": f"Shop {i}"}
            for i in get_distinct_ids("merchant_id")
        ],
    } | tables
    return Star(lambda table: make_df(spark, table, tables[table]))


def spy_on_text_reads(monkeypatch):
    """Patch ``DataFrameReader.text`` and return a list that records every path passed to it."""
    read_paths = []
    original_read_text = DataFrameReader.text

    def record_and_read(reader, paths, **options):
        read_paths.extend(paths)
        return original_read_text(reader, paths, **options)

    monkeypatch.setattr(DataFrameReader, "text", record_and_read)
    return read_paths


def write_statements(output_dir, statements):
    """Write ``{file name: records}`` as files with the standard header and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, records in statements.items():
        (output_dir / name).write_bytes("\n".join([HEADER_LINE, *records, ""]).encode())
    return str(output_dir)
