"""Byte-pair encoding and decoding of a corpus with a compiled tokenization automaton.

The vocabulary is a byte-level BPE file in the JSON format of the ``tokenizers`` library, with or without a
mark for word ends. Ids equal that library's without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from wattloom.llm.batches import (
    to_list_array,
    apply_text_udf,
    to_struct_array,
    share,
    slice_by_size,
)
from wattloom.llm.bpe_automaton import TokenAutomaton
from wattloom.llm.tables import expand_struct

_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED = 40

# The byte-level format: bytes that stand for themselves in a vocabulary, and its standard split into words.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The steps of vocabularies with word ends: composed, lower case, and white space dropped.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NORMALIZED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Anything but composed Latin, Cyrillic, kana, Han, Hangul and common punctuation, on which Unicode versions agree.
_FALLBACK_CHAR_PATTERN = re.compile(
    r"[^\t\n\r -~\xa0-\u017f\u0400-\u0481\u2010-\u2027\u20ac\u3001\u3002\u3041-\u3096\u30a1-\u30fc"
    r"\u4e00-\u9fa5\uac00-\ud7a3]"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """The character that stands for each byte."""
    hidden = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    return [
        chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)
    ]


class _PreTokenizer:
    """Normalises a text and splits it into words, as the vocabulary file prescribes.

    The two common recipes take one regular expression. Other recipes, and texts with characters on which Unicode
    versions differ, go through the slower normaliser and pre-tokenizer of the ``tokenizers`` library.
    """

    def __init__(self, spec: dict) -> None:
        *splits, byte_level = (spec["pre_tokenizer"] or {}).get(
            "pretokenizers", [spec["pre_tokenizer"] or {}]
        )
        if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "the vocabulary must be byte-level and add no leading space"
            )
        no_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._steps = tokenizers.Tokenizer.from_str(json.dumps(spec | no_model))
        folded_split = {
            "type": "Split",
            "pattern": {"Regex": _NORMALIZED_WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        recipe = (spec["normalizer"], splits, byte_level.get("use_regex", True))
        self._folds = recipe == (
            {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
            [folded_split],
            False,
        )
        self._is_common = self._folds or recipe == (None, [], True)
        self._pattern = regex.compile(
            _NORMALIZED_WORD_PATTERN if self._folds else _BYTE_LEVEL_WORD_PATTERN
        )

    def __call__(self, text: str) -> list[str]:
        if self._is_common and not _FALLBACK_CHAR_PATTERN.search(text):
            return self._pattern.findall(
                text.lower() if self._folds else text, concurrent=False
            )
        if self._steps.normalizer is not None:
            text = self._steps.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._steps.pre_tokenizer.pre_tokenize_str(text)
        ]


class _WordEncodingCache(dict):
    """Maps a word to its packed ids by walking the automaton, and remembers a bounded number of words."""

    def __init__(self, automaton: TokenAutomaton, marks_word_ends: bool) -> None:
        self._automaton = automaton
        self._end_shift = 256 if marks_word_ends else 0

    def __missing__(self, word: str) -> bytes:
        symbols = list(word.encode())
        symbols[-1] += self._end_shift
        ids = array("i", self._automaton.encode(symbols)).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class Codec:
    """A vocabulary compiled for use inside tasks. Its size depends on the vocabulary alone."""

    def __init__(self, spec: dict) -> None:
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models can be compiled")
        if any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched literally")
        if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")
        self._split = _PreTokenizer(spec)

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        characters = _bytes_to_unicode()
        base = [
            vocabulary[symbol + end]
            for end in (["", suffix] if suffix else [""])
            for symbol in characters
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._paths = _WordEncodingCache(TokenAutomaton(base, merges), bool(suffix))

        self._added = {
            token["content"]: array("i", [token["id"]]).tobytes() for token in added
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({longest_first or '(?!)'})")

        # Without a decoder, labels are written as the vocabulary spells them, with spaces between.
        self._separator = b"" if spec["decoder"] else b" "
        byte_of = {character: byte for byte, character in enumerate(characters)}
        spelled = (
            (lambda label: bytes(map(byte_of.get, label)))
            if spec["decoder"]
            else str.encode
        )
        labels = {
            token: spelled(label)
            for label, token in vocabulary.items()
            if label not in self._added
        }
        labels |= {token["id"]: token["content"].encode() for token in added}
        self._labels = pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 1)], pa.binary()
        )

    def _packed_ids(self, text: str) -> bytes:
        parts = self._around_added.split(text)
        parts[1::2] = [self._added[part] for part in parts[1::2]]
        parts[::2] = [
            b"".join(map(self._paths.__getitem__, self._split(part)))
            for part in parts[::2]
        ]
        return b"".join(parts)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        ids = [
            np.frombuffer(self._packed_ids(text.decode(errors="replace")), np.int32)
            for text in texts
        ]
        return to_list_array(np.concatenate(ids), list(map(len, ids)))

    def decode(self, paths: pa.ListArray) -> pa.Array:
        """Emit the label of every arc. Ids that name no arc emit nothing."""
        ids = paths.flatten().fill_null(-1).to_numpy()
        known = (ids >= 0) & (ids < len(self._labels))
        lengths = np.bincount(
            pc.list_parent_indices(paths).to_numpy()[known], minlength=len(paths)
        )
        joined = pc.binary_join(
            to_list_array(self._labels.take(ids[known]), lengths), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=2)
def compile_codec(path: str) -> Codec:
    """Compile a vocabulary file. Only the machine that submits the job has to have it."""
    with open(path, encoding="utf-8") as file:
        return Codec(json.load(file))


def encode(docs: DataFrame, path: str, with_decoded: bool = False) -> DataFrame:
    """Add each whole text's ``ids`` and ``n_tokens``, and on request what the ids decode to, as ``decoded``.

    A null text is empty and has no tokens. Every row is encoded on its own and nothing is shuffled, so repeated
    rows, the order of rows and the other columns stay as they are.
    """
    codec = share(docs.sparkSession, compile_codec(path))

    def tokenize(texts: list[bytes]) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()), ids=ids, **decoded
        )

    fields = "n_tokens: long, ids: array<int>" + (
        ", decoded: string" if with_decoded else ""
    )
    return expand_struct(docs, apply_text_udf(tokenize, f"struct<{fields}>"))


def decode(rows: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``. A null list is empty; null and unknown ids are skipped."""
    codec = share(rows.sparkSession, compile_codec(path))

    @arrow_udf("string")
    def emit_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for part in slice_by_size(paths.value_lengths().to_numpy()):
                yield codec.value.decode(paths[part])

    return rows.withColumn(
        "decoded", emit_labels(coalesce("ids", F.array().cast("array<int>")))
    )
