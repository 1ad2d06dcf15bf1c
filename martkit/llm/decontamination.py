"""Finding benchmark items inside documents, also where some words were changed.

Items and documents are compared by words. A random walk over a window of words
(the CGK embedding: at each step, a random function of the current word decides
whether to move on to the next) turns a small edit distance between two windows
into a small Hamming distance between their walks. So windows that hardly differ
likely agree at a few sampled steps of the walk, and these samples serve as hash
keys. Sampling is repeated with new walks until items with up to a fifth of their
words edited are found with the wanted recall. An exact edit distance decides.
Items of a few words are looked up by their halves, one of which a single edit leaves
as it is. In scripts without
blanks, such as Chinese, every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import Words, pieces, split_words
from martkit.sources.tables import read_table

U64 = np.uint64
EDITS = 0.2
LEAST_WORDS = 8
SAMPLES = 4
REPEATS = 10
# Benchmark text in one index; larger benchmarks are matched in several blocks.
BLOCK_BYTES = 4 << 20


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edits that turn ``item`` into some part of ``text``, and the end of the first such part."""
    column = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item.tolist(), 1):
        change = np.append(i, np.minimum(row[:-1] + (text != U64(word)), row[1:] + 1))
        row = np.minimum.accumulate(change - column) + column
    end = int(row.argmin())
    return int(row[end]), end


def window_size(words: int) -> int:
    """Words in each window of an item."""
    return 1 << (max(2, 2 * words // 3).bit_length() - 1)


class BenchmarkIndex:
    """Hash keys of the windows of benchmark items, for one block of a benchmark."""

    def __init__(self, ids: list, texts: list[str | None], edits: float = EDITS, least_words: int = LEAST_WORDS,
                 repeats: int = REPEATS, samples: int = SAMPLES, seed: int = 23):
        draw = np.random.default_rng(seed)
        self.edits = edits
        words = split_words(pa.array(texts, pa.string()), unspaced=True)
        self.items, self.ids = [], []
        # Short items, or halves of them, by number of words and key: the item, and the part's first word.
        self.short: dict[int, dict[int, list[tuple[int, int]]]] = {}
        short = []
        for i, item_id in enumerate(ids):
            item = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            if len(item) >= least_words:
                self.items.append(item)
                self.ids.append(item_id)
            elif len(item):
                short.append((item, item_id))
        # Windows are the largest power of two that leaves a third of the item over, so that every
        # item has several, and some begin and go on without an edit.
        sizes = [window_size(len(i)) for i in self.items]
        self.levels = []
        for size in sorted(set(sizes)):
            windows = [(n, o) for n, i in enumerate(self.items) if sizes[n] == size
                       for o in range(0, len(i) - size + 1, max(1, size // 16))]
            item = np.array([n for n, _ in windows])
            offset = np.array([o for _, o in windows])
            h = np.concatenate([self.items[n][o:o + size] for n, o in windows])
            start = np.arange(len(windows)) * size
            walks = []
            for _ in range(repeats):
                # The first sample comes early: it spares most windows the rest of the walk.
                early = draw.integers(2, 6)
                steps = np.sort(np.append(draw.choice(np.arange(6, 2 * size + samples), samples - 1, replace=False), early))
                moves = draw.integers(0, 1 << 63, int(steps[-1]) + 1, dtype=np.uint64) * U64(2) + U64(1)
                keys = [k for k, _ in _walk(h, start, start + size, steps, moves)]
                order = np.argsort(keys[-1], kind="stable")
                walks.append((steps, moves, [np.unique(k) for k in keys], keys[-1][order], order))
            openings = np.unique(h[start] * U64(3) + h[start + 1])
            self.levels.append((size, item, offset, openings, walks))
        for item, item_id in short:
            half = len(item) // 2
            for first, part in ((0, item[:half]), (half, item[half:])) if int(len(item) * edits) else ((0, item),):
                *_, (_, key) = _run_keys(part, len(part))
                self.short.setdefault(len(part), {}).setdefault(int(key[0]), []).append((len(self.ids), first))
            self.items.append(item)
            self.ids.append(item_id)
        self.openings = np.zeros(1 << 20, bool)
        for level in self.levels:
            self.openings[(level[3] >> U64(44)).astype(np.int64)] = True

    def _candidates(self, words: Words) -> np.ndarray:
        """Rows (text row, item, first word) where an item may stand."""
        h = words.hashes
        if len(h) < 2 or not self.levels:
            return np.empty((0, 3), np.int64)
        pair = h[:-1] * U64(3) + h[1:]
        near = np.flatnonzero(self.openings[(pair >> U64(44)).astype(np.int64)])
        found = []
        for size, item, offset, openings, walks in self.levels:
            start = near[_among(pair[near], openings)]
            row = np.searchsorted(words.bounds, start, "right") - 1
            end = np.minimum(start + size, words.bounds[row + 1])
            for steps, moves, stages, keys, order in walks:
                left = np.arange(len(start))
                key = np.empty(0, U64)
                walk = _walk(h, start, end, steps, moves)
                kept = None
                for known in stages:
                    key, left = next(walk) if kept is None else walk.send(kept)
                    kept = _among(key, known)
                key, left = key[kept], left[kept]
                low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                hit = np.repeat(np.arange(len(key)), high - low)
                nth = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                window = order[low[hit] + nth]
                found.append(np.stack([row[left[hit]], item[window], start[left[hit]] - offset[window]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def _short_candidates(self, words: Words) -> np.ndarray:
        """Rows (text row, item, first word) where a short item or a half of one stands word for word."""
        found = [(-1, 0, 0)]
        for size, keys in _run_keys(words.hashes, max(self.short, default=0)):
            if size in self.short:
                start = np.flatnonzero(_among(keys, np.array(sorted(self.short[size]), U64)))
                row = np.searchsorted(words.bounds, start, "right") - 1
                inside = start + size <= words.bounds[row + 1]
                for at, r in zip(start[inside].tolist(), row[inside].tolist()):
                    found += [(r, item, at - first) for item, first in self.short[size][int(keys[at])]]
        return np.array(sorted(set(found))[1:], np.int64).reshape(-1, 3)

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, its benchmark items with the best place of each."""
        out: list[list[dict]] = []
        for _, piece in pieces(texts, 1 << 20):
            words = split_words(piece, unspaced=True)
            best: list[dict[int, dict]] = [{} for _ in range(len(piece))]
            found = np.concatenate([self._candidates(words), self._short_candidates(words)])
            close = np.zeros(len(found), bool)  # to the candidate before it
            close[1:] = (found[1:, 0] == found[:-1, 0]) & (found[1:, 1] == found[:-1, 1]) \
                & (found[1:, 2] - found[:-1, 2] < 16)
            for group in np.split(found, np.flatnonzero(~close)[1:]) if len(found) else []:
                row, item = int(group[0, 0]), int(group[0, 1])
                match = self._verify(words, row, item, int(group[0, 2]), int(group[-1, 2]))
                if match and match["distance"] < best[row].get(item, {"distance": 1 << 60})["distance"]:
                    best[row][item] = match
            out += [[m for _, m in sorted(b.items())] for b in best]
        return out

    def _verify(self, words: Words, row: int, item: int, first: int, last: int) -> dict | None:
        need = self.items[item]
        most = int(len(need) * self.edits)
        a = max(int(words.bounds[row]), first - most)
        b = min(int(words.bounds[row + 1]), last + len(need) + most)
        text = words.hashes[a:b]
        if np.isin(need, text).sum() < len(need) - most:
            return None
        distance, end = edit_distance(need, text)
        if distance > most:
            return None
        _, length = edit_distance(need[::-1], text[:end][::-1])
        return {"item_id": self.ids[item], "first_word": a + end - length - int(words.bounds[row]),
                "n_words": length, "distance": distance, "similarity": 1 - distance / len(need)}


def _run_keys(h: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of all runs of one word, of two words and so on, up to ``most``."""
    keys = np.zeros(len(h), U64)
    for size in range(1, min(most, len(h)) + 1):
        keys = keys[:len(h) - size + 1] * U64(0x9E3779B97F4A7C15) + h[size - 1:]
        yield size, keys


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted array."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _walk(h: np.ndarray, start: np.ndarray, end: np.ndarray, steps: np.ndarray, moves: np.ndarray):
    """Walk over many windows at once; yield (keys so far, windows still walking) at every sampled step.

    The caller may send back which of these windows go on; all do by default.
    """
    left, at = np.arange(len(start)), start.copy()
    key = h[start] * U64(3)
    sampled = set(steps.tolist())
    for step in range(int(steps[-1]) + 1):
        word = np.where(at < end[left], h[np.minimum(at, len(h) - 1)], U64(0))
        if step in sampled:
            key = (key ^ word) * U64(0x9E3779B97F4A7C15)
            kept = yield key, left
            if kept is not None:
                left, at, key, word = left[kept], at[kept], key[kept], word[kept]
        at = at + ((word * moves[step]) >> U64(63)).astype(np.int64)


FOUND = "array<struct<item_id:bigint,first_word:int,n_words:int,distance:int,similarity:double>>"
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()),
                             ("distance", pa.int32()), ("similarity", pa.float64())]))


def benchmark_matches(benchmark: DataFrame, edits: float = EDITS, least_words: int = LEAST_WORDS,
                      block_bytes: int = BLOCK_BYTES):
    """A column function from text to the benchmark items in it, as an array of structs.

    ``benchmark`` has ``item_id`` and ``text``. An item is found where at most the share ``edits``
    of its words must be changed, added or taken out. Items under ``least_words`` words may have one
    edit at most, and none under five. Items that are null or have no word match nothing. A large benchmark is read in blocks of about
    ``block_bytes``, so an index never outgrows its executors; all blocks meet every text.
    """
    spark = benchmark.sparkSession
    benchmark = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    matchers = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"]))
        index = BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows], edits, least_words)
        matchers.append(_matcher(spark.sparkContext.broadcast(index)))
    return lambda text: F.concat(*(m(text) for m in matchers))


def _matcher(index):
    return arrow_udf(lambda t: pa.array(index.value.find(t), _FOUND), FOUND)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of the best place, ``distance``
    in words and ``similarity``. Null texts hold nothing; repeated rows are reported again. No shuffle.
    """
    found = docs.select("doc_id", F.explode(benchmark_matches(benchmark)(F.col("text"))).alias("m"))
    return found.select("doc_id", "m.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    return docs.where(F.size(benchmark_matches(benchmark)(F.col("text"))) == 0)


def document_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
