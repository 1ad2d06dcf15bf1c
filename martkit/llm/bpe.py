"""Byte-level BPE encoding and decoding of text columns.

A word's merges are found with a segment tree over its adjacent pairs. A leaf
holds the merge rank of the pair that starts there, joined with its place, so
the root always names the leftmost pair of lowest rank. Merging it changes three
leaves, and their ancestors are updated in logarithmic time, until no pair in
the word can be merged. Many words run side by side, one numpy row each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import pieces
from martkit.sources.tables import read_table

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same rule for texts in ASCII, where the standard library's engine is faster.
SPLIT_ASCII = re.compile(r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
NO_PAIR = np.int64(1) << 62
CACHED_WORDS = 250_000
ENCODED_BYTES = 2 << 20
ROWS = 4096


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of ``tokenizers``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {k: v for k, v in vocab.items() if k not in special}
        self.special = special
        self.bytes_of = {v: bytes(alphabet[c] for c in k) for k, v in plain.items()}
        self.bytes_of |= {v: k.encode() for k, v in special.items()}
        self.first = np.zeros(256, np.int64)
        for shown, byte in alphabet.items():
            self.first[byte] = vocab[shown]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.ids = {i: i for i in self.bytes_of}
        self.text_of = {i: str(i) for i in self.bytes_of}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        self.known = {k: (v,) for k, v in special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of token pairs; ``NO_PAIR`` where they don't merge or one is missing."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((right >= 0) & (left >= 0) & (self.pairs[at] == pair), self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of non-empty words of similar length."""
        n, longest = len(words), max(map(len, words))
        leaves = 1 << max(1, (longest - 1).bit_length())
        shift = leaves.bit_length() - 1
        size = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
        place = np.arange(leaves)
        token = np.full((n, leaves + 1), -1, np.int64)  # the last column stands for "no neighbour"
        token[:, :-1] = np.where(place < size[:, None], self.first[raw], -1)
        after = np.tile(np.append(np.minimum(place + 1, leaves), leaves), (n, 1))
        before = np.tile(np.append(np.where(place == 0, leaves, place - 1), leaves), (n, 1))

        def leaf(left, right, at):
            rank = self._rank(left, right)
            return np.where(rank < NO_PAIR, (rank << shift) | at, NO_PAIR)

        tree = np.full((n, 2 * leaves), NO_PAIR, np.int64)
        tree[:, leaves:] = leaf(token[:, :-1], token[:, 1:], place)
        for level in range(shift - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        row = np.arange(n)
        while len(row := row[tree[row, 1] < NO_PAIR]):
            root = tree[row, 1]
            here = root & (leaves - 1)
            gone = after[row, here]
            right, left = after[row, gone], before[row, here]
            new = self.merged[root >> shift]
            token[row, here], token[row, gone] = new, -1
            after[row, here], before[row, right] = right, here
            before[row, leaves] = leaves
            tree[row, leaves + gone] = NO_PAIR
            tree[row, leaves + here] = leaf(new, token[row, right], here)
            inner = left < leaves
            tree[row[inner], leaves + left[inner]] = leaf(token[row, left], new, left)[inner]
            rows = np.concatenate([row, row, row[inner]])
            node = leaves + np.concatenate([here, gone, left[inner]])
            for _ in range(shift):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        kept = token >= 0
        # One object per id, whatever the number of cached words that have it.
        flat, ends = list(map(self.ids.__getitem__, token[kept].tolist())), np.cumsum(kept.sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before, those of similar length together."""
        by_size: dict[int, list[str]] = {}
        for w in words:
            by_size.setdefault((len(w.encode()) - 1).bit_length(), []).append(w)
        for bits, group in by_size.items():
            step = max(1, min(ROWS, (1 << 18) >> bits))
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip(part, self.merge([w.encode() for w in part]), strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of texts; the strings of special tokens in them become those tokens.

        The new words of all the texts are encoded together, so pass many at a time.
        """
        parts = [self.cut.split(t) if self.cut else [t] for t in texts]
        split = [[[p] if p in self.special else (SPLIT_ASCII if p.isascii() else SPLIT).findall(p)
                  for p in row] for row in parts]
        words = set(chain.from_iterable(chain.from_iterable(split)))
        if len(self.known) > CACHED_WORDS:
            self.known = {k: (v,) for k, v in self.special.items()}
        self.learn(words.difference(self.known))
        ids_of = self.known.__getitem__
        return [list(chain.from_iterable(map(ids_of, chain.from_iterable(row)))) for row in split]

    def encode_column(self, texts: pa.Array) -> Iterator[list[int]]:
        """Token ids of a text column, row by row; null texts are empty texts."""
        for _, piece in pieces(texts, ENCODED_BYTES):
            yield from self.encode([t or "" for t in piece.to_pylist()])

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def shared_codec(definition: str) -> BytePairCodec:
    """One codec for each vocabulary and worker process, with the words it has met."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file's text, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_column(spark: SparkSession, vocabulary: str):
    """A column function from text to an array of token ids; null texts give an empty array."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        codec = shared_codec(shared.value)
        rows = [np.array(ids, np.int32) for ids in codec.encode_column(texts)]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(rows) if rows else np.empty(0, np.int32))

    return arrow_udf(encode, "array<int>")


def decode_column(spark: SparkSession, vocabulary: str):
    """A column function from an array of token ids to text; a null array gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        codec = shared_codec(shared.value)
        return pa.array([None if x.as_py() is None else codec.decode(x.as_py()) for x in ids], pa.string())

    return arrow_udf(decode, "string")


def round_trip_column(spark: SparkSession, vocabulary: str):
    """A column function that encodes texts, decodes the ids and returns digests of both."""
    shared = spark.sparkContext.broadcast(vocabulary)
    sha = lambda b: hashlib.sha256(b).hexdigest()
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digests(texts: pa.Array) -> pa.Array:
        codec, out = shared_codec(shared.value), []
        for ids in codec.encode_column(texts):
            listed = ",".join(map(codec.text_of.__getitem__, ids)).encode()
            out.append({"n_tokens": len(ids), "ids_sha256": sha(listed),
                        "decoded_sha256": sha(codec.decode(ids).encode())})
        return pa.array(out, kind)

    return arrow_udf(digests, "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens`` and the digests of its token ids and decoded text.

    Null texts count as empty (no token). Repeated rows stay repeated. One pass, no shuffle.
    """
    digest = round_trip_column(docs.sparkSession, vocabulary)
    found = docs.select("doc_id", digest(F.col("text")).alias("_d"))
    return found.select("doc_id", "_d.n_tokens", "_d.ids_sha256", "_d.decoded_sha256")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests that show a lossless round trip."""
    return token_digests(read_table(spark, sf_dir, "documents"), read_vocabulary())
