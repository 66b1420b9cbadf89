"""Test Merkle trees against a reference implementation, along with tree similarity and edit detection."""

import hashlib
import re

from pyspark.sql import functions as F

from spendstar.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprints,
)
from tests.helpers import to_tuples
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    generate_prose,
    uses_python_workers,
    table,
)


def compute_merkle_root(text):
    def hash_node(level, parts):
        return hashlib.sha256(f"{level}{''.join(parts)}".encode()).hexdigest()[:32]

    sections = [[]]
    for line in text.split("\n"):
        sections[-1].append(
            hash_node(
                1,
                [
                    hash_node(0, sentence)
                    for sentence in re.findall(r"[^.!?]+[.!?]*|[.!?]+", line)
                ],
            )
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(3, [hash_node(2, section) for section in sections if section])


def test_root_hashes_match_reference_for_edge_case_documents(spark):
    fingerprinted_df = with_fingerprints(make_edge_case_documents(spark))
    assert not uses_python_workers(fingerprinted_df)
    assert all(
        root == compute_merkle_root(text or "")
        for text, root in to_tuples(fingerprinted_df.select("text", "fingerprint"))
    )
    assert with_fingerprints(make_documents(spark, [])).collect() == []


def test_distinct_texts_have_distinct_root_hashes(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        " ",
        "a",
        "A",
        "a\n",
        "\na",
        "a.b",
        "a.\nb",
        "a. b",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\r\nb",
    ]
    assert with_fingerprints(make_documents(spark, texts)).select(
        "fingerprint"
    ).distinct().count() == len(texts)


def test_similarity_decreases_with_more_edits(spark):
    original = generate_prose(2400, 1).split("\n")
    unrelated = generate_prose(2400, 2).split("\n")
    versions = [
        original,
        original[::-1],
        *(
            original[:n_unchanged] + unrelated[n_unchanged:]
            for n_unchanged in (80, 50, 10, 0)
        ),
    ]
    tree = merkle_tree(F.lit("\n".join(original)))
    similarity_df = make_documents(spark, map("\n".join, versions)).select(
        "doc_id", tree_similarity(tree, merkle_tree("text"))
    )
    scores = [score for _, score in sorted(to_tuples(similarity_df))]
    assert (
        scores[0] == 1 > scores[1] > scores[2] > scores[3] > scores[4] > scores[5] == 0
    )
    assert abs(scores[3] - 0.5) < 0.02


def test_locate_edits_reports_added_and_removed_lines(spark):
    lines = generate_prose(2400, 1).split("\n")
    edited = [
        *lines[:10],
        "A new paragraph.",
        *lines[10:60],
        lines[60] + " More.",
        *lines[61:],
    ]
    before = [
        (1, "\n".join(lines)),
        (2, "same"),
        (2, "same"),
        (3, "a\nb"),
        (4, "gone"),
        (5, "x\ny"),
        (None, "p"),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "same"),
        (3, "a\nb\na"),
        (5, "y\nx"),
        (6, None),
        (None, "q"),
    ]
    edits_df = locate_edits(
        *(
            with_fingerprints(table(spark, "doc_id long, text string", rows))
            for rows in (before, after)
        )
    )
    assert not uses_python_workers(edits_df)
    assert sorted(to_tuples(edits_df.drop("section_no"))) == [
        (1, "added", 11),
        (1, "added", 62),
        (1, "removed", 61),
        (3, "added", 3),
        (4, "removed", 1),
        (6, "added", 1),
    ]


def test_insertion_preserves_later_section_hashes(spark):
    text = generate_prose(4800, 1)
    hashes_df = with_fingerprints(
        make_documents(spark, [text, f"A new title\n{text}"])
    ).select("tree.sections.hash")
    (original_hashes,), (edited_hashes,) = to_tuples(hashes_df)
    assert (
        len(original_hashes) > 15
        and len(set(original_hashes) ^ set(edited_hashes)) <= 2
    )
