"""Metastore views that let any SQL client query a store without this library."""

from __future__ import annotations

from collections import defaultdict

from spendstar.schema import FACT_TABLE
from spendstar.sources.files import without_globbing
from spendstar.sources.store import TableStore


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _read_table_sql(store: TableStore, table: str) -> str:
    """Build the SQL that reads a table. The empty first SELECT defines the schema even if it has no parts yet."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in store.schema(table)
    )
    names_by_parent = defaultdict(list)
    for part in store.parts(table):
        parent, _, name = without_globbing(part).rpartition("/")
        names_by_parent[parent].append(name)
    globs = (
        f"{parent}/{{{','.join(names)}}}" for parent, names in names_by_parent.items()
    )
    scans = (f"SELECT * FROM parquet.{_quote_identifier(glob)}" for glob in globs)
    return " UNION ALL ".join([f"SELECT {', '.join(columns)} WHERE false", *scans])


def publish_views(store: TableStore, database: str) -> None:
    """Create or replace a view in the existing ``database`` for each table of this version. Rerun after a commit.

    Views are replaced one at a time, with the fact table last, so readers never see a fact without its dimension rows.
    """
    for table in sorted(store.names, key=lambda name: name == FACT_TABLE):
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(table)} AS {_read_table_sql(store, table)}"
        )
