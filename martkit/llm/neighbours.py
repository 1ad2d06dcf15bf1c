"""Nearest vectors by counting collisions on random lines.

Vectors are projected on random lines, and each line keeps its values in sorted
order. A query opens a window around its own value on every line. All windows
widen together (virtual rehashing: no table is rebuilt for a wider search), and
a vector met on enough lines has its inner product computed exactly. The search
of a query ends once its k-th best vector is nearer than what the windows cover
with the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.sources.tables import read_table

LINES = 32
HALF_WINDOW = 1.0
RECALL = 0.9
GROWTH = 1.2
FIRST_DISTANCE = 0.45
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def collision_threshold(lines: int = LINES, half_window: float = HALF_WINDOW, recall: float = RECALL) -> int:
    """Most collisions to ask for, so that a vector at the covered distance still passes with ``recall``."""
    p = math.erf(half_window / math.sqrt(2))
    tail = 0.0
    for n in range(lines, -1, -1):
        tail += math.comb(lines, n) * p ** n * (1 - p) ** (lines - n)
        if tail >= recall:
            return n
    return 0


class CollisionIndex:
    """Sorted projections of one block of vectors.

    Largest inner products become smallest distances by one more coordinate, which
    fills every vector up to the length of the longest; a query's is zero. Queries
    are brought to that length too, which does not change their order of neighbours.
    """

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 5):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(np.sqrt(norms.max()))
        rest = np.sqrt(np.maximum(norms.max() - norms, 0))
        self.lines = _spread_lines(vectors.shape[1] + 1, lines, seed)
        values = vectors @ self.lines[:-1] + rest[:, None] * self.lines[-1]
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, positions of vectors that include the ``k`` best with high probability.

        ``own`` has the position of the query itself among the vectors, or -1; it is never found.
        """
        n = len(self.vectors)
        least = collision_threshold(self.lines.shape[1])
        scale = self.longest / np.linalg.norm(queries, axis=1)
        centres = (queries * scale[:, None]) @ self.lines[:-1]
        distances = FIRST_DISTANCE * GROWTH ** np.arange(math.ceil(math.log(2.1 / FIRST_DISTANCE, GROWTH)) + 1)
        reach = HALF_WINDOW * self.longest * np.concatenate([-distances[::-1], distances])
        # edges[query, line]: the window's ends for every distance, widest on the outside
        edges = np.stack([np.searchsorted(v, centres[:, j, None] + reach) for j, v in enumerate(self.values)], axis=1)
        for query, factor, edge, mine in zip(queries, scale, edges, own, strict=True):
            met = np.zeros(n, np.int64)
            score = np.full(n, -np.inf)
            yield self._widen(query, factor, edge, mine, k, least, distances * self.longest, met, score)

    def _widen(self, query, factor, edge, mine, k, least, distances, met, score) -> np.ndarray:
        rounds = len(distances)
        for r in range(rounds + 1):
            # Only what the wider windows add is counted; the last round takes all that is left.
            outer, inner = (rounds - 1 - r, rounds + r), (rounds - r, rounds + r - 1)
            added = []
            for j, line in enumerate(self.order):
                a, b = (edge[j, outer[0]], edge[j, outer[1]]) if r < rounds else (0, len(line))
                if r == 0:
                    added.append(line[a:b])
                else:
                    added += [line[a:edge[j, inner[0]]], line[edge[j, inner[1]]:b]]
            met += np.bincount(np.concatenate(added), minlength=len(met))
            if mine >= 0:
                met[mine] = -len(self.order)
            new = np.flatnonzero((met >= least) & np.isneginf(score))
            score[new] = inner_products(self.vectors[new], query)
            found = np.flatnonzero(score > -np.inf)
            if len(found) < k:
                continue
            worst = np.partition(score[found], -k)[-k]
            # In the filled-up space the squared distance is 2 M^2 less twice the scaled inner product.
            if r == rounds or 2 * self.longest ** 2 - 2 * worst * factor <= distances[r] ** 2:
                return found[score[found] >= worst]
        return found


def _spread_lines(dimensions: int, lines: int, seed: int) -> np.ndarray:
    """Random directions as columns, at right angles to each other in groups, of normal scale."""
    draw = np.random.default_rng(seed)
    groups = [np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0] for _ in range(-(-lines // dimensions))]
    return np.hstack(groups)[:, :lines] * math.sqrt(dimensions)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner product of each row, added up in the same order for all, so that equal vectors have equal ones."""
    return np.einsum("ij,j->i", vectors, query)


FOUND = "query_id bigint, vec_id bigint, score double"


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one block for every query of another; ties go to smaller ids."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        ids = vectors["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], _matrix(vectors)[order]
        index = CollisionIndex(matrix)
        asked, query_ids = _matrix(queries), queries["vec_id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        own = np.where(ids[at] == query_ids, at, -1)
        for query_id, query, found in zip(query_ids, asked, index.search(asked, k, own), strict=True):
            score = inner_products(matrix[found], query)
            best = np.lexsort((ids[found], -score))[:k]
            out.append((np.full(len(best), query_id), ids[found][best], score[best]))
    parts = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["embedding"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query, among all vectors but its own.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, nearest first and ties to the smaller id; fewer rows if there are fewer vectors.
    Vectors that are null, zero, of another length than most, or hold null or non-finite components
    take no part; of rows that repeat an id one takes part. Every block of vectors meets every block
    of queries once, so memory is bounded whatever the size of either table.
    """
    usable = _usable(vectors)
    width = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("embedding") == (width["n"] if width else 0))
    asked = _usable(queries).where(F.size("embedding") == (width["n"] if width else 0))
    blocks = usable.count() // BLOCK_VECTORS + 1
    parts = asked.count() // BLOCK_QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "embedding", deal(parts).alias("part"), every(blocks).alias("block"))
    right = usable.select("vec_id", "embedding", deal(blocks).alias("block"), every(parts).alias("part"))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")) \
        .applyInArrow(lambda q, v: search_block(q, v, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL AND embedding IS NOT NULL") \
        .where(finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
