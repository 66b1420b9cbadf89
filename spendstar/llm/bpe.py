"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of all distinct words in a batch are stored in one flat array. Each merge round looks up the
ranks of new adjacent pairs by binary search over the sorted pair keys, merges each word's lowest-ranked
pair, and removes the words with no mergeable pairs left. Token IDs match the ``tokenizers`` library,
which is used only for the tokenizer file's normalization and pre-tokenization rules.

No shuffle is needed. Rows are processed independently, so null IDs and duplicate rows need no special
handling and empty input gives empty output. Null or empty text has no tokens, and no text is truncated or padded.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendstar.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from spendstar.llm.texts import CHUNK_BYTES, map_texts_streaming, slice_by_size

_NO_MERGE = np.iinfo(np.int32).max
# Larger than other operators' batches, because bigger batches have more duplicate words to encode only once.
_BATCH_BYTES = 3 << 20

# A byte-level vocabulary maps printable bytes to themselves, and the others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), 0x100)
)

# Byte classes. A _RISKY byte is the second-to-last UTF-8 byte of some non-ASCII whitespace character.
_OTHER, _LETTER, _RISKY, _STOP, _BLANK = range(5)
_BYTE_CLASS_MEMBERS = {
    _LETTER: string.ascii_letters.encode(),
    _RISKY: b"\x80\x81\x9a\xc2",
    _BLANK: string.whitespace.encode(),
}
# Latin, Greek and Cyrillic letters. No Unicode normalization form composes two of them.
_ALPHABETIC_CHARS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def tokenizer_path(name: str) -> str:
    """Return the path of tokenizer file ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_tokenizer_config(path: str) -> tuple[dict, Tokenizer]:
    """Return the tokenizer config with defaults applied, and a tokenizer with its rules but an empty vocabulary."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if "merges" not in config["model"]:
        raise ValueError("Only BPE is supported.")
    tokenizer = Tokenizer.from_str(
        json.dumps(
            config
            | {
                "added_tokens": [],
                "model": config["model"] | {"vocab": {}, "merges": []},
            }
        )
    )
    defaults = json.loads(tokenizer.to_str())
    return defaults | config | {"model": defaults["model"] | config["model"]}, tokenizer


def _split_at_word_boundaries(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries: before whitespace, and between a letter and one of ``delimiters``."""
    data, text_offsets = get_string_buffers(texts)
    class_members = _BYTE_CLASS_MEMBERS | {_STOP: delimiters}
    class_table = bytes(
        next(
            (
                byte_class
                for byte_class in class_members
                if byte in class_members[byte_class]
            ),
            _OTHER,
        )
        for byte in range(256)
    )
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    before_prev = byte_classes[:-2]
    prev = byte_classes[1:-1]
    current = byte_classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (current == _BLANK) & (prev != _BLANK) & (
        before_prev != _RISKY
    ) | (current == _STOP) & (prev == _LETTER)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


class MergeRules:
    """BPE merge rules, given as rows of (left, right, merged) token IDs in rank order."""

    def __init__(self, rules: np.ndarray, max_token_length: int):
        rank_by_token = np.full(rules.max() + 1, -1)
        rank_by_token[rules[:, 2]] = np.arange(len(rules))
        if (rank_by_token[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError("Every merge must rank after those that make its parts.")
        keys = rules[:, 0].astype(np.int64) << 32 | rules[:, 1]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self.merged = rules[:, 2].astype(np.int32)
        self.reach = max_token_length

    def _rank(
        self, symbols: np.ndarray, is_word_start: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs starting at ``positions``. Pairs that span two words never merge."""
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        encoded_keys = pc.dictionary_encode(keys)
        keys = encoded_keys.dictionary.to_numpy()
        indices = np.searchsorted(self.keys, keys)
        ranks = np.where(
            self.keys[indices] == keys, self.ranks[indices], _NO_MERGE
        ).take(encoded_keys.indices.to_numpy())
        ranks[is_word_start.take(positions + 1, mode="wrap")] = _NO_MERGE
        return ranks

    def _due(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the positions to merge in this round: each word's lowest rank, left to right in runs like ``aaa``.

        A merge cannot involve symbols further apart than the maximum token length. Long words are therefore split
        into blocks of that size, each compared only with its adjacent blocks, so they also finish in few rounds.
        """
        is_block_start = is_word_start.copy()
        is_block_start[:: self.reach] = True
        starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, starts)
        continuations = np.flatnonzero(~is_word_start[starts])
        local_min = np.minimum(block_min, _NO_MERGE - 1)
        local_min[continuations] = np.minimum(
            local_min[continuations], block_min[continuations - 1]
        )
        local_min[continuations - 1] = np.minimum(
            local_min[continuations - 1], block_min[continuations]
        )
        positions = np.flatnonzero(
            ranks == np.repeat(local_min, np.diff(starts, append=len(ranks)))
        )
        if (overlaps := ranks[positions] == ranks[positions - 1]).any():
            continues_run = overlaps & (np.diff(positions, prepend=-2) == 1)
            run_start = np.maximum.accumulate(
                np.where(continues_run, 0, np.arange(len(positions)))
            )
            positions = positions[
                ~overlaps[run_start] & ((positions - positions[run_start]) % 2 == 0)
            ]
        return positions

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply the merges and return each word's token IDs, given the concatenated ``symbols`` and word ``lengths``."""
        active_words = np.arange(len(lengths))
        is_word_start = concat_ranges(0, lengths) == 0
        symbols, ranks = symbols.copy(), self._rank(
            symbols, is_word_start, np.arange(len(symbols))
        )
        finished_words, tokens = [], []
        while len(active_words):
            starts = np.flatnonzero(is_word_start)
            lengths = np.diff(starts, append=len(is_word_start))
            is_finished = np.minimum.reduceat(ranks, starts) == _NO_MERGE
            drop_mask = np.repeat(is_finished, lengths)
            finished_words.append(active_words[is_finished])
            tokens.append(
                to_list_array(
                    symbols[drop_mask], lengths_to_offsets(lengths[is_finished])
                )
            )

            positions = self._due(ranks, is_word_start)
            symbols[positions], drop_mask[positions + 1] = (
                self.merged[ranks[positions]],
                True,
            )
            ranks[positions] = ranks[positions - 1] = -1
            remaining = np.flatnonzero(~drop_mask)
            active_words = active_words[~is_finished]
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            is_word_start = is_word_start[remaining]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._rank(symbols, is_word_start, stale_positions)
        return pa.concat_arrays(tokens).take(np.argsort(np.concatenate(finished_words)))


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a JSON file, with optional end-of-word suffix support."""

    def __init__(self, path: str, special_tokens: bool = True):
        config, tokenizer = _read_tokenizer_config(path)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self._refuse_unsupported(config)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.merges = MergeRules(rules, max(map(len, vocab)))
        # Each special token passes through the merges as a word of one placeholder character.
        special_ids = {
            token["content"]: token["id"]
            for token in added_tokens
            if special_tokens or not token["special"]
        }
        placeholders = dict(enumerate(special_ids, max(_CODEPOINT_TO_BYTE) + 1))
        self.special_letters = {
            content: chr(codepoint) for codepoint, content in placeholders.items()
        }
        self.special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
        )
        self.symbols = np.zeros(
            (max([*_CODEPOINT_TO_BYTE, *placeholders]) + 1, 2), np.int32
        )
        self.symbols[list(_CODEPOINT_TO_BYTE)] = [
            (vocab[chr(codepoint)], vocab[chr(codepoint) + suffix])
            for codepoint in _CODEPOINT_TO_BYTE
        ]
        self.symbols[list(placeholders)] = np.array(list(special_ids.values()))[:, None]
        self.stops, self.plain_letters = self._find_stops(
            special_ids
        ), self._find_plain_letters(special_ids)

        self.decodes_bytes = config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                if self.decodes_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token["id"]: token["content"].encode() for token in added_tokens}
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def _refuse_unsupported(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            model["type"] != "BPE"
            or any(model[option] for option in unsupported_options)
            or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or len(
                _split_at_word_boundaries(
                    pa.array([token["content"] for token in added_tokens], pa.string()),
                    b"",
                )[0]
            )
            != len(added_tokens)
            or self.splitter is None
            or self._split("a bc.\nd")
            not in (["a", "bc", ".", "d"], ["a", "Ġbc", ".", "Ċ", "d"])
        ):
            raise ValueError(
                "Only plain byte-level BPE that splits words at white space is supported."
            )

    def _split(self, text: str) -> list[str]:
        text = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]

    def _find_stops(self, special_strings: Collection[str]) -> bytes:
        """Return the ASCII punctuation that ends an alphabetic word in pre-tokenization and is in no special token."""
        candidates = (
            char for char in string.punctuation if char not in "".join(special_strings)
        )
        return "".join(
            char
            for char in candidates
            if self._split(f"a{char}s") == ["a", *self._split(f"{char}s")]
        ).encode()

    def _find_plain_letters(self, special_strings: Collection[str]) -> dict[str, str]:
        """Map letters to their pre-tokenized form, if they never cause a split and have that form anywhere in a word."""
        word_prefix = self._split(" a")[0][:-1]
        letter_map = {}
        reserved = "".join(
            special for special in special_strings if special.strip().isalpha()
        )
        for letter in _ALPHABETIC_CHARS:
            encoded = "".join(self._split(f" {letter}")).removeprefix(word_prefix)
            expected = [f"{word_prefix}{encoded}a{encoded}{encoded}"]
            if (
                encoded
                and letter not in reserved
                and self._split(f" {letter}a{letter}{letter}") == expected
            ):
                letter_map[letter] = encoded
        return letter_map

    def _plain_words(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Pre-tokenize the common case, a space followed by ``plain_letters``. Return a mask and one word per match."""
        is_plain = pc.match_substring_regex(
            pieces, rf"\A [{''.join(self.plain_letters)}]+\z"
        )
        translation_table = str.maketrans(
            self.plain_letters | {" ": " " + self._split(" a")[0][:-1]}
        )
        translated = (
            get_string_buffers(pieces.filter(is_plain))[0]
            .tobytes()
            .decode()
            .translate(translation_table)
        )
        return (
            np.asarray(is_plain),
            pc.split_pattern(pa.array([translated]), " ").flatten()[1:],
        )

    def _words(self, piece: str) -> list[str]:
        text, *rest = self.special.split(piece)
        words = self._split(text)
        for special, text in zip(rest[::2], rest[1::2], strict=True) if rest else ():
            words += [self.special_letters[special], *self._split(text)]
        return words

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        codepoints = np.frombuffer(
            get_string_buffers(words)[0].tobytes().decode().encode("utf-16-le"), "<u2"
        )
        symbols = self.symbols[:, 0].take(codepoints)
        word_ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[word_ends] = self.symbols[codepoints[word_ends], 1]
        return self.merges.apply(symbols, lengths)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        pieces, text_offsets = _split_at_word_boundaries(texts, self.stops)
        pieces = pieces.dictionary_encode()
        is_plain, plain_words = self._plain_words(pieces.dictionary)
        other_words = pa.array(
            map(self._words, pieces.dictionary.filter(~is_plain).to_pylist()),
            pa.list_(pa.string()),
        )
        words = pa.concat_arrays(
            [to_list_array(plain_words, np.arange(len(plain_words) + 1)), other_words]
        )

        chunks = slice_by_size(
            words.values, pc.binary_length(words.values), CHUNK_BYTES // 8
        )
        tokens = pa.chunked_array(
            map(self._merge, chunks), pa.list_(pa.int32())
        ).combine_chunks()
        tokens_by_piece = pa.ListArray.from_arrays(
            tokens.offsets.take(words.offsets), tokens.values
        )
        piece_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        tokens = tokens_by_piece.take(piece_indices).take(pieces.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        texts = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self.decodes_bytes else b" "
        )
        if self.decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )
        return texts.view(pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        return pa.concat_arrays(
            [
                self._spell(chunk)
                for chunk in slice_by_size(ids, ids.value_lengths(), CHUNK_BYTES // 4)
            ]
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy())


def encode(
    docs: DataFrame, tokenizer_file: str, special_tokens: bool = True
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` array column. No BOS or EOS tokens are added.

    Special token strings in the text are encoded as those tokens, unless ``special_tokens`` is false.
    ``tokenizer_file`` is read only on the driver; executors do not need a copy.
    """
    tokenizer = BpeTokenizer(tokenizer_file, special_tokens)
    return docs.withColumn(
        "token_ids", map_texts_streaming(tokenizer.encode, "array<int>", _BATCH_BYTES)
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` text column, keeping special tokens.

    If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
    Null and unknown IDs are skipped, and a null array decodes to an empty string.
    """
    tokenizer = BpeTokenizer(tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text in one pass, adding a ``tokens`` struct column.

    Its ``packed`` field holds the token IDs as little-endian unsigned 32-bit integers, ready for a training
    data loader, and ``decoded`` holds the text that a model trained on them would generate.
    """
    tokenizer = BpeTokenizer(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(
            packed=_pack_token_ids(ids), decoded=tokenizer.decode(ids)
        )

    return docs.withColumn(
        "tokens",
        map_texts_streaming(
            encode_and_decode, "packed binary, decoded string", _BATCH_BYTES
        ),
    )
