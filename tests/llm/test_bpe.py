"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import hashlib
import json
import random
import string
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendstar.llm import bpe, queries
from tests.helpers import to_tuples
from tests.llm.helpers import EDGE_CASE_ROWS, make_edge_case_documents, table

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "a",
        "aaaaaaa",
        "!!!!!!!!!",
        "it's we'LL 'tis .'s",
        "12 ½ ²",
        "a  b \n\n c \t",
        "x    y",
    ],
    *[
        "ΟΔΥΣΣΕΥΣ İstanbul",
        "é ́",
        "\x1c\x85 \x00",
        "漢字かな 😀👍🏽",
        "Ɤ՘",
        "a.b,c; d?!",
    ],
    *[
        "<|endoftext|>",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
        "<|endof",
        "text|>",
        "x  <|endoftext|>",
    ],
]


@cache
def both(name):
    return bpe.BpeTokenizer(bpe.tokenizer_path(name)), Tokenizer.from_file(
        bpe.tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_cases_match_reference_batched_and_individually(name):
    for texts in [EDGE_CASE_TEXTS, *([text] for text in EDGE_CASE_TEXTS)]:
        assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=5) | st.sampled_from(EDGE_CASE_TEXTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_unicode_whitespace_matches_reference(name):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    assert_matches_reference_tokenizer(
        name,
        [
            f"a{first}{second}{second}b{first} "
            for first in whitespace
            for second in whitespace
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_european_characters_match_reference_at_any_word_position(name):
    rng = random.Random(2)
    characters = [chr(code) for code in range(0x600)]
    letters = [char for char in characters if char.isalpha()]
    mixed_text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(5000)
    )
    assert_matches_reference_tokenizer(
        name,
        [
            mixed_text,
            *(f"x {char} {char}b b{char} B{char}{char}b" for char in characters),
        ],
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_punctuation_pairs_after_letter_match_reference(name):
    punctuation = string.punctuation
    assert_matches_reference_tokenizer(
        name,
        [
            f"it{first}s we{first}{second}ll on{first}\u0338"
            for first in punctuation
            for second in punctuation
        ],
    )


def test_alphabetic_and_punctuated_special_tokens_are_not_split(tmp_path):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path(TOKENIZER_FILES[1]))
    path = str(tmp_path / "more.json")
    tokenizer.add_special_tokens(["pad", "[turn.end]"])
    tokenizer.save(path)
    assert_matches_reference_tokenizer(
        path, ["a pad and a notepad[turn.end] [turn.en] Été"]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_very_long_words_match_reference(name):
    rng = random.Random(1)
    letter_runs = "".join(
        rng.choice("aeohs") * rng.choice([1, 1, 2, 3, 50, 333]) for _ in range(600)
    )
    punctuation_runs = "".join(
        rng.choice("!.-=*") * rng.choice([1, 2, 7, 200]) for _ in range(600)
    )
    assert_matches_reference_tokenizer(
        name,
        [
            "".join(rng.choices("etaoinshr", k=100_000)),
            letter_runs,
            punctuation_runs,
            "ha" * 9_999,
        ],
    )


def test_byte_level_round_trip_preserves_edge_case_documents(spark):
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    docs = make_edge_case_documents(spark)
    result = bpe.decode(bpe.encode(docs, path), path)
    assert result.columns == [*docs.columns, "decoded"]
    pairs = to_tuples(result.select("text", "decoded"))
    assert len(pairs) == len(EDGE_CASE_ROWS) and all(
        decoded == (text or "") for text, decoded in pairs
    )
    assert bpe.round_trip(docs.filter("doc_id = 0"), path).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    df = table(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 65],)],
        partitions=1,
    )
    decoded = bpe.decode(df, bpe.tokenizer_path("byte_bpe_50k.json")).select("decoded")
    assert sorted(to_tuples(decoded)) == [("",), ("",), ("ab",)]


def test_disabled_special_tokens_are_encoded_as_plain_text():
    tokenizer = bpe.BpeTokenizer(
        bpe.tokenizer_path(TOKENIZER_FILES[1]), special_tokens=False
    )
    ids = tokenizer.encode(pa.array(["a<|endoftext|>"]))
    assert 50256 not in ids[0].as_py() and tokenizer.decode(ids).to_pylist() == [
        "a<|endoftext|>"
    ]


def test_unsupported_tokenizer_config_is_rejected(tmp_path):
    config = json.loads(Path(bpe.tokenizer_path(TOKENIZER_FILES[1])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeTokenizer(tmp_path / "other.json")


def test_sample_corpus_digests_match_reference(spark, corpus_dir, sample_texts):
    _, reference = both(queries.TOKENIZER)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(to_tuples(queries.token_digests(spark, corpus_dir))) == sorted(
        expected
    )
