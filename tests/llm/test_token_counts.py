"""Test separator-based token counting on files with known document boundaries."""

import numpy as np
import pytest

from spendstar.llm.token_counts import count_tokens, list_token_files
from tests.helpers import to_tuples
from tests.llm.helpers import table

END_TOKEN_ID = 0x0101
# When adjacent, these two tokens contain the separator's byte pattern across the token boundary.
FILLER_TOKEN_IDS = [0x0100, 0x0001]
FILES = {
    "plain.bin": ([3, 0, 0, 1, 7, 40, 2, 4], 0),
    "open end +%20 [1].bin": ([0, 5], 23),
    "no separator.bin": ([], 9),
    "empty.bin": ([], 0),
}


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 1), (2, 5), (4, 1000)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    expected = {}
    for name, (lengths, tail_length) in FILES.items():
        tokens, doc_rows = [], []
        for length, terminated in [
            *((n, True) for n in lengths),
            *[(tail_length, False)] * bool(tail_length),
        ]:
            doc_rows.append((len(doc_rows), len(tokens), length, terminated))
            tokens += (FILLER_TOKEN_IDS * length)[:length] + [END_TOKEN_ID] * terminated
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + b"\x01" * bool(tail_length)
        )
        expected[name[:2]] = doc_rows
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), END_TOKEN_ID, token_bytes, block_tokens
    )
    doc_rows = [
        (file.rpartition("/")[2][:2], *rest) for file, *rest in to_tuples(counts_df)
    ]
    assert sorted(doc_rows) == sorted(
        (name, *row) for name, rows in expected.items() for row in rows
    )


def test_ignores_nulls_duplicates_and_extra_columns_in_file_listing(spark, tmp_path):
    (tmp_path / "one.bin").write_bytes(np.array([5, 6, END_TOKEN_ID], "<u2").tobytes())
    uri = (tmp_path / "one.bin").as_uri()
    rows = [(uri, 6, 1), (uri, 6, 2), (None, 6, 3), (f"{uri}.gone", None, 4)]
    files_df = table(spark, "file string, n_bytes long, start int", rows)
    assert to_tuples(count_tokens(files_df, END_TOKEN_ID)) == [(uri, 0, 0, 2, True)]
    assert to_tuples(count_tokens(files_df.filter("start = 0"), END_TOKEN_ID)) == []


def test_rejects_out_of_range_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(list_token_files(spark, str(tmp_path)), 100_257)
