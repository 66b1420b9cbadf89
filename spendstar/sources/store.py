"""Versioned Parquet tables with atomic multi-table commits.

Each write goes to a new folder, ``<root>/<table>/part-<id>``. A JSON manifest in
``<root>/_versions`` lists the folders that make up every table, and readers use the latest one.
Publishing the manifest is the only step visible to readers, so output from a job that fails
before that point never becomes visible.

Committed data is never modified or deleted, and an open snapshot is unaffected by later commits.
If two writers start from the same version, the second to commit fails, provided the file
system rejects a rename onto an existing file, as HDFS does. Elsewhere, run one writer at a time.
"""

from __future__ import annotations

import copy
import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendstar.sources import files
from spendstar.sources.tables import create_empty_df, read_parquet, write_table

# Compact a size tier once it has this many parts. Parts with at least ``_LARGE_PART_ROWS`` rows are excluded.
PARTS_PER_TIER = 8
_SMALL_PART_ROWS = 1_000
_LARGE_PART_ROWS = 30_000_000
_VERSIONS_TO_PROBE = 8


class SchemaMismatch(ValueError):
    """The incoming columns or types don't match the table's schema."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed first. Reopen the store and retry."""


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_versions/{version:010d}.json"


class TableStore:
    """A snapshot of the tables under ``root``. ``marks`` holds small metadata values committed with them."""

    DECLARED: ClassVar[dict[str, StructType]] = {}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict,
        marks: dict[str, Any],
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.marks = marks
        self._tables = tables

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Self:
        """Open the given version, or the latest by default. Writes nothing; a new location opens as version 0."""
        root = files.qualify_path(spark, str(root))
        if version is None:
            stems = (
                name.removesuffix(".json")
                for name in files.list_names(spark, f"{root}/_versions")
            )
            version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if version:
            return cls(
                spark,
                root,
                version,
                **json.loads(files.read_text(spark, _manifest_path(root, version))),
            )
        tables = {
            name: {"schema": schema.jsonValue(), "parts": []}
            for name, schema in cls.DECLARED.items()
        }
        return cls(spark, root, 0, tables, {})

    def reopen(self) -> Self:
        """Open the latest version of this store, probing the next few versions before listing them all."""
        for version in (
            range(self.version, self.version + _VERSIONS_TO_PROBE)
            if self.version
            else ()
        ):
            if not files.exists(self.spark, _manifest_path(self.root, version + 1)):
                return self.open(self.spark, self.root, version)
        return self.open(self.spark, self.root)

    @property
    def names(self) -> list[str]:
        """The names of the tables."""
        return list(self._tables)

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._tables[name]["schema"])

    def parts(self, name: str) -> list[str]:
        """Return the locations of a table's parts."""
        return [
            part if "/" in part else f"{self.root}/{name}/{part}"
            for part in self._tables[name]["parts"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        schema = self.schema(name)
        parts = self.parts(name)
        return (
            read_parquet(self.spark, schema, *parts)
            if parts
            else create_empty_df(self.spark, schema)
        )

    def unused_folders(self) -> list[str]:
        """List folders this version doesn't reference: replaced parts, and output of aborted or running jobs."""
        unused = []
        for name in self.names:
            existing = {
                f"{self.root}/{name}/{part}"
                for part in files.list_names(self.spark, f"{self.root}/{name}")
            }
            unused += sorted(existing - set(self.parts(name)))
        return unused

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(self)


class Transaction(TableStore):
    """The next version of a store, visible only to its writer until ``commit``.

    Multiple threads may write to it, each to its own tables. When used as a context manager, it is
    rolled back if the block raises an exception.
    """

    def __init__(self, base: TableStore):
        tables, marks = copy.deepcopy((base._tables, base.marks))
        super().__init__(base.spark, base.root, base.version + 1, tables, marks)
        self._kind = type(base)
        self._written: list[files.ManagedPath] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if isinstance(error, Exception):
            self.discard()

    def append(
        self, name: str, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append rows to a table, creating it if needed. Returns the written rows, with ``n_rows`` and ``metrics``."""
        self._admit(name, rows.schema)
        part = files.ManagedPath(self.spark, f"{self.root}/{name}", "part")
        self._written.append(part)
        written_rows, metric_values = write_table(
            rows, part.location, n_rows=F.count("*"), **metrics
        )
        if self.parts(name) and not metric_values["n_rows"]:
            part.remove()
            return create_empty_df(self.spark, rows.schema), metric_values
        self._tables[name]["parts"].append(part.name)
        self._tables[name].setdefault("rows", {})[part.name] = metric_values["n_rows"]
        return written_rows, metric_values

    def extend(
        self, name: str, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run size-tiered compaction on a growing table's small parts, then ``append`` the rows.

        This keeps the part count low and rewrites each row only a few times. Large or attached parts are skipped.
        """
        tiers = defaultdict(list)
        for part, n_rows in self._tables.get(name, {}).get("rows", {}).items():
            if n_rows < _LARGE_PART_ROWS:
                tier = int(math.log(max(n_rows / _SMALL_PART_ROWS, 1), PARTS_PER_TIER))
                tiers[tier].append(f"{self.root}/{name}/{part}")
        for parts in tiers.values():
            if len(parts) >= PARTS_PER_TIER:
                self.rewrite(name, parts, lambda df: df.hint("rebalance"))
        return self.append(name, rows, **metrics)

    def rewrite(
        self,
        name: str,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the given ``parts`` of a table with the result of applying ``transform`` to their rows."""
        table = self._tables[name]
        retained_parts = [
            part
            for part, location in zip(table["parts"], self.parts(name), strict=True)
            if location not in parts
        ]
        table.update(
            parts=retained_parts,
            rows={
                part: n_rows
                for part, n_rows in table.get("rows", {}).items()
                if part in retained_parts
            },
        )
        self.append(
            name, transform(read_parquet(self.spark, self.schema(name), *parts))
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""
        self._tables.pop(name, None)
        self.append(name, rows)

    def attach(self, name: str, location: str) -> None:
        """Add external Parquet data to a table without copying it. The data must not change afterwards."""
        self._admit(
            name, self.spark.read.parquet(files.without_globbing(location)).schema
        )
        self._tables[name]["parts"].append(files.qualify_path(self.spark, location))

    def commit(self) -> TableStore:
        """Publish all changes atomically and return the new version."""
        manifest = {"tables": self._tables, "marks": self.marks}
        # A manifest write that raises may still have succeeded, so delete files only on a commit conflict.
        written_parts, self._written = self._written, []
        try:
            files.write_text_atomically(
                self.spark,
                _manifest_path(self.root, self.version),
                json.dumps(manifest),
            )
        except FileExistsError:
            self._written = written_parts
            self.discard()
            raise ConcurrentWrite(
                f"Version {self.version} of {self.root} already exists."
            ) from None
        return self._kind(
            self.spark, self.root, self.version, **copy.deepcopy(manifest)
        )

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        while self._written:
            self._written.pop().remove()

    def _admit(self, name: str, incoming_schema: StructType) -> None:
        schema = self._kind.DECLARED.get(name, incoming_schema)
        self._tables.setdefault(name, {"schema": schema.jsonValue(), "parts": []})
        expected = self.schema(name).simpleString()
        actual = incoming_schema.simpleString()
        if actual != expected:
            raise SchemaMismatch(f"{name} holds {expected}, not {actual}.")
