"""Document fingerprints as Merkle trees, with built-in functions only.

The root hashes a document's sections, a section its paragraphs, and a paragraph, which is a line,
its sentences. Equal roots mean equal texts, and an edit changes only the nodes above it.

A section ends at a blank line, or after any paragraph whose hash starts with 0 or 1. Text without
blank lines thus has sections too, and since content decides where they end, inserting a paragraph
leaves the later sections as they were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+|[.!?]++"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where a lambda refers to it for every element."""
    return F.transform(F.array(value), use)[0]


def _digest(level: str, content: Column) -> Column:
    """128 bits of SHA-256. The level is part of the input, so no node can pass for one of another level."""
    return F.substring(F.sha2(F.concat_ws("", F.lit(level), content), 256), 1, 32)


def _build_paragraph_node(line: Column) -> Column:
    leaves = F.transform(
        F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0),
        lambda sentence: _digest("0", sentence),
    )
    return _let(
        leaves,
        lambda hashes: F.struct(
            _digest("1", hashes).alias("hash"), hashes.alias("sentences")
        ),
    )


def _build_section_node(paragraphs: Column) -> Column:
    return F.struct(
        _digest("2", paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs")
    )


def _split_into_sections(paragraphs: Column) -> Column:
    def closes_section(number: Column) -> Column:
        paragraph = paragraphs[number - 1]
        return (
            (number == F.size(paragraphs))
            | (F.size(paragraph["sentences"]) == 0)
            | (paragraph["hash"] < "2")
        )

    def cut_at(ends: Column) -> Column:
        def section(end: Column, index: Column) -> Column:
            before = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return _let(
                F.slice(paragraphs, before + 1, end - before), _build_section_node
            )

        return F.transform(ends, section)

    return _let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), closes_section), cut_at
    )


def merkle_tree(text: Column | str) -> Column:
    """The tree of a whole text, as a struct of ``root`` and ``sections``. Null is the empty text."""
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return _let(
        _let(paragraphs, _split_into_sections),
        lambda sections: F.struct(
            _digest("3", sections["hash"]).alias("root"), sections.alias("sections")
        ),
    )


def _distinct_node_hashes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    levels = (
        F.array(tree["root"]),
        tree["sections"]["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    )
    return F.array_distinct(F.concat(*levels))


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of their distinct nodes that two trees have in common: 0 to 1, and 1 only for equal texts."""
    shared = _let(
        F.array(_distinct_node_hashes(tree), _distinct_node_hashes(other)),
        lambda both: 2
        * F.size(F.array_intersect(both[0], both[1]))
        / (F.size(both[0]) + F.size(both[1])),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(shared)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's ``tree`` and its root, the ``fingerprint``. Nothing is shuffled.

    Each row is treated by itself, so null ids and repeated rows need no rule, and an empty table
    stays empty. A null text is the empty one, and the work is linear in the length of a text.
    """
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def _find_unmatched_nodes(nodes: DataFrame, place: str) -> DataFrame:
    """The nodes that the other version of their document lacks, or has fewer times."""
    alike = Window.partitionBy("doc_id", "node.hash")
    turn = F.row_number().over(
        Window.partitionBy("doc_id", "node.hash", "added").orderBy(place)
    )
    in_other = F.when(
        F.col("added"), F.count_if(~F.col("added")).over(alike)
    ).otherwise(F.count_if("added").over(alike))
    return nodes.withColumn("unmatched", turn > in_other).filter("unmatched")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The paragraphs in which two results of ``with_fingerprints`` differ. The texts are not needed.

    Returns ``doc_id``, ``change`` (added or removed), and the ``section_no`` and ``paragraph_no``, from 1,
    in the version that has the paragraph. Only differing roots, and below them only differing sections,
    are opened. A paragraph that merely moved is no change, and a document that one version lacks is
    added or removed in whole. Null ids are skipped, and of a repeated id the greatest root counts.
    """

    def trees(docs: DataFrame, name: str) -> DataFrame:
        return (
            docs.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max_by("tree", "tree.root").alias(name))
        )

    changed = (
        trees(before, "old")
        .join(trees(after, "new"), "doc_id", "full")
        .filter("NOT old.root <=> new.root")
    )
    sections = changed.selectExpr(
        "doc_id", "stack(2, false, old, true, new) AS (added, tree)"
    ).selectExpr("doc_id", "added", "posexplode(tree.sections) AS (section, node)")
    length = F.size("node.paragraphs")
    first = (
        F.sum(length).over(Window.partitionBy("doc_id", "added").orderBy("section"))
        - length
    )
    paragraphs = _find_unmatched_nodes(
        sections.withColumn("first", first), "section"
    ).selectExpr(
        "doc_id",
        "added",
        "section",
        "first",
        "posexplode(node.paragraphs) AS (place, node)",
    )
    numbered = paragraphs.withColumn(
        "paragraph_no", (F.col("first") + F.col("place") + 1).cast("int")
    )
    return _find_unmatched_nodes(numbered, "paragraph_no").selectExpr(
        "doc_id",
        "if(added, 'added', 'removed') AS change",
        "section + 1 AS section_no",
        "paragraph_no",
    )
