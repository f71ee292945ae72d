"""Byte-level BPE encoding and decoding.

A word is held as a contiguous list of part ids beside a contiguous list with
the rank of each adjacent pair. Merging scans the ranks for the minimum,
deletes that boundary and refreshes the two neighbouring ranks. The scan is
quadratic in the word's length, which is the fastest way for ordinary words;
longer ones keep the same order of merges in a heap.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

NO_MERGE = 1 << 40
SHORT_WORD = 256
CACHED_WORDS = 500_000
PACK = [struct.Struct(f"<{n}I").pack for n in range(9)]
# How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same split for texts in Latin script, on which the standard library's
# classes agree with these and run more than twice as fast.
LATIN_WORDS = re.compile(
    r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\t\n\r\x20-\x7e\u00c0-\u024f]")


def split_words(text: str) -> list[str]:
    return (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder(dict):
    """A vocabulary; as a dict, it keeps the packed ids of words met before."""

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: bytes(symbols[c] for c in s) for s, i in vocab.items()}
        self.pieces |= {i: s.encode() for s, i in added.items()}
        self.of_byte = [0] * 256
        for s, b in symbols.items():
            self.of_byte[b] = vocab[s]
        # For each token, the ranks of its merges with the token after it.
        self.after: list[dict[int, int]] = [{} for _ in range(max(self.pieces) + 1)]
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.after[vocab[left]][vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.added = {s: np.array([i], "<u4").tobytes() for s, i in added.items()}
        self.special = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(added, key=len, reverse=True)) + ")"
        ) if added else None

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            ids = [self.of_byte[b] for b in word.encode()]
            ids = self.merge(ids) if len(ids) <= SHORT_WORD else self.merge_long(ids)
            packed = np.array(ids, "<u4").tobytes() if len(ids) > 8 else PACK[len(ids)](*ids)
            if len(packed) > 4 * SHORT_WORD:
                return packed
        if len(self) >= CACHED_WORDS:  # words not met since the last time are forgotten
            self.older = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def merge(self, ids: list[int]) -> list[int]:
        after, merged = self.after, self.merged
        ranks = [after[a].get(b, NO_MERGE) for a, b in pairwise(ids)]
        while ranks and (least := min(ranks)) != NO_MERGE:
            i = ranks.index(least)
            new = ids[i] = merged[least]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = after[ids[i - 1]].get(new, NO_MERGE)
            if i < len(ranks):
                ranks[i] = after[new].get(ids[i + 1], NO_MERGE)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        follow, n = self.after, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(pairwise(ids))
                if (r := follow[a].get(b, NO_MERGE)) != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    r = follow[ids[left]].get(ids[right], NO_MERGE)
                    if r != NO_MERGE:
                        heapq.heappush(heap, (r, left, ids[left], ids[right]))
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """The ids as packed little-endian unsigned 32-bit integers."""
        if self.special is None or self.special.search(text) is None:
            return b"".join(map(self.__getitem__, split_words(text)))
        return b"".join(self.added[part] if part in self.added else
                        b"".join(map(self.__getitem__, split_words(part)))
                        for part in self.special.split(text) if part)

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)


def token_ids(text: Column, tokenizer: str) -> Column:
    """The token ids of a text, as packed little-endian unsigned 32-bit
    integers (``numpy.frombuffer(ids, "<u4")``).

    ``tokenizer`` is a byte-level BPE file in JSON, readable on every executor.
    Strings of added tokens inside a text become those tokens. Null counts as
    the empty text, which has no ids.
    """
    @F.pandas_udf(BinaryType())
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(tokenizer)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)
    return encode(text)


def text_of_ids(ids: Column, tokenizer: str) -> Column:
    """The text that packed ids stand for, added tokens included; byte
    sequences that are not UTF-8 show as replacement characters."""
    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(tokenizer)
        for packed in batches:
            yield pd.Series([encoder.decode(p) if p else "" for p in packed], dtype=object)
    return decode(ids)


def ids_and_text(text: Column, tokenizer: str) -> Column:
    """A struct with ``token_ids`` of a text as ``ids`` and, as ``decoded``, what
    ``text_of_ids`` makes of them. One Python worker a core does both, so the
    vocabulary is held once and the ids cross to Spark only once."""
    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer)
        for texts in batches:
            ids = [encoder.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series([encoder.decode(i) for i in ids], dtype=object)})
    return both(text)


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (packed), ``n_tokens`` and ``decoded`` to every row; columns
    of these names are replaced. An empty table stays empty."""
    found = docs.withColumn("ids", ids_and_text(F.col(text), tokenizer))
    return (found.withColumn("decoded", F.col("ids.decoded")).withColumn("ids", F.col("ids.ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
