"""Near-duplicate texts: all pairs whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Candidates come from a forest of MinHash signatures. Each tree has its own signature of
every text, and its rows are stored in sorted order, so that texts with a common
prefix of any length lie together, as below one node of a prefix trie. Texts are first
matched by whole signatures. The similarities of the pairs found that way tell what share
of all links a shorter prefix would find, and the prefix is shortened until that share
reaches the target recall. Texts that met are then compared exactly, in blocks of bounded size.

Texts with the same set of 5-grams are collapsed first and counted as copies, so
large groups of copies cost one comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.components import connected_components
from martkit.llm.words import mix, pieces, runs, split_words
from martkit.session import new_work_dir
from martkit.sources.tables import read_table

NGRAM = 5
SIMILARITY = 0.8
TREES = 24
DEPTH = 12
RECALL = 0.999
BLOCK_NGRAMS = 300_000
BLOCK_TEXTS = 1000
U32, U64 = np.uint32, np.uint64


def chance_to_meet(similarity, length: int, trees: int = TREES):
    """Probability that two texts share a prefix of this length in at least one tree; a number or a column."""
    return 1 - (1 - similarity ** length) ** trees


def least_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix by which even pairs of just this similarity meet with the wanted recall."""
    return next((n for n in range(DEPTH, 1, -1) if chance_to_meet(similarity, n) >= recall), 1)


def sketch(texts: pa.Array) -> pa.Array:
    """Per text: number of distinct n-grams, a hash of their set, and its signatures in all trees.

    A signature is ``DEPTH`` bytes, one for each of as many random orders of all n-grams: a digest
    of the text's first n-gram in that order.
    """
    draw = np.random.default_rng(17)
    flips = draw.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
    factors = draw.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | U32(1)
    size, content, signatures = [np.empty(0, np.int64)], [np.empty(0, U64)], []
    for _, piece in pieces(texts):
        grams, bounds = distinct_ngrams(piece)
        counts = np.diff(bounds)
        some = np.flatnonzero(counts)
        heads = bounds[:-1][some]
        size.append(counts)
        whole = np.zeros(len(piece), U64)
        signature = np.zeros((len(piece), TREES * DEPTH), np.uint8)
        if len(some):
            whole[some] = mix(np.add.reduceat(mix(grams), heads))
            short = (grams >> U64(32)).astype(U32)
            for k in range(TREES * DEPTH):
                least = np.minimum.reduceat((short ^ flips[k]) * factors[k], heads)
                signature[some, k] = (least * U32(0x9E3779B1)) >> U32(24)
        content.append(whole)
        signatures += [row.tobytes() for row in signature]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(size).astype(np.int32)), pa.array(np.concatenate(content).view(np.int64)),
         pa.array(signatures, pa.binary())], ["size", "node", "signatures"])


def agreement(one: pa.Array, other: pa.Array) -> pa.Array:
    """Estimated similarity of two texts: the share of equal bytes in their signatures."""
    a, b = (_signature_matrix(x) for x in (one, other))
    return pa.array((a == b).mean(axis=1), pa.float64())


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), TREES * DEPTH)


def _prefixes(signatures: np.ndarray, trees: int, length: int) -> np.ndarray:
    """Hashed prefixes of every row in the first ``trees`` trees."""
    wide = np.zeros((len(signatures), trees, 16), np.uint8)
    wide[:, :, :length] = signatures.reshape(len(signatures), TREES, DEPTH)[:, :trees, :length]
    halves = wide.view(U64)
    return mix(halves[:, :, 0] + mix(halves[:, :, 1]))


def distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every row, and the row bounds.

    A text of fewer than five words has one n-gram, of all its words. In scripts without blanks,
    such as Chinese, every character is a word.
    """
    grams, bounds = runs(split_words(texts, unspaced=True), NGRAM)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(bounds)))


def common_ngrams(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as a matrix."""
    grams = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = counts[place] > 1
    place = (np.cumsum(counts > 1) - 1)[place[shared]]
    row = row[shared]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [first, first + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[row[a:b], place[a:b] - first] = 1
        total += part @ part.T
    return total


def compare_block(table: pa.Table, similarity: float, length: int) -> pa.Table:
    """Exact links inside one unit of work.

    Rows hold ``node``; ``group``, the texts to compare with each other; ``own``, the text's block in
    it; ``first`` and ``second``, the blocks to compare (equal within one block); ``copies``,
    ``signatures`` and ``text``. If the group is a common prefix, ``tree`` is the number of its
    tree, and texts that share a prefix in an earlier tree are left to that one, so that each pair counts
    once. Returns per node the weight of its links and the smallest node it hangs together with here.
    """
    node, group, block, copies, tree = (table[c].to_numpy() for c in ("node", "group", "own", "copies", "tree"))
    across = table["first"].to_numpy() != table["second"].to_numpy()
    signatures = table["signatures"].combine_chunks()
    sets = []
    for _, piece in pieces(table["text"].combine_chunks()):
        grams, bounds = distinct_ngrams(piece)
        sets += np.split(grams, bounds[1:-1])
    whole = np.array([mix(np.add.reduce(mix(s), keepdims=True))[0] if len(s) else 0 for s in sets], U64)
    # An id on several rows with other texts brings those along; each node counts once in a group.
    right = np.flatnonzero(whole.view(np.int64) == node)
    right = right[np.lexsort((node[right], group[right]))]
    new = np.ones(len(right), bool)
    new[1:] = (np.diff(node[right]) != 0) | (np.diff(group[right]) != 0)
    right = right[new]
    found_node, found_links, found_root = [], [], []
    for rows in np.split(right, np.flatnonzero(np.diff(group[right])) + 1):
        if len(rows) == 0:
            continue
        size = np.array([len(sets[r]) for r in rows], np.float64)
        both = common_ngrams([sets[r] for r in rows]).astype(np.float64)
        linked = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-9
        if across[rows[0]]:
            linked &= block[rows][:, None] != block[rows][None, :]
        if tree[rows[0]]:
            for earlier in _prefixes(_signature_matrix(signatures.take(pa.array(rows))), tree[rows[0]], length).T:
                linked &= earlier[:, None] != earlier[None, :]
        np.fill_diagonal(linked, False)
        found_node.append(node[rows])
        found_links.append(linked @ copies[rows])
        found_root.append(_smallest_reached(node[rows], linked))
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    return pa.table({"node": join(found_node), "links": join(found_links).astype(np.int64), "root": join(found_root)})


def _smallest_reached(node: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest node in each row's connected part."""
    root = node.copy()
    while True:
        near = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        new = np.minimum(root, near)
        if (new == root).all():
            return root
        root = new


def meetings(forest: DataFrame, length: int) -> DataFrame:
    """Texts that share a prefix with others: ``node``, ``tree``, ``group`` (the prefix) and its smallest node ``first``."""
    keyed = forest.select("node", "tree", F.xxhash64("tree", F.substring("signature", 1, length)).alias("group"))
    shared = keyed.groupBy("group").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return keyed.join(shared.drop("last"), "group")


def shortened_length(forest: DataFrame, texts: DataFrame, similarity: float, recall: float) -> int:
    """Longest prefix by which the texts' links are found with the wanted recall.

    Starts from pairs that share a whole signature. Each of them stands for as many links of its
    similarity as it takes to find one of them that way. One more pair that is just similar
    enough counts for what none of them shows; without any pairs it decides alone.
    """
    pairs = meetings(forest, DEPTH).where("node > first").select("node", "first").distinct()
    other = texts.select(F.col("node").alias("first"), F.col("signatures").alias("others"))
    alike = arrow_udf(agreement, "double")(F.col("signatures"), F.col("others"))
    found = pairs.join(texts.select("node", "signatures"), "node").join(other, "first") \
        .select(alike.alias("alike")).where(F.col("alike") >= similarity)
    stands_for = 1 / chance_to_meet(F.col("alike"), DEPTH)
    least = least_length(similarity, recall)
    lengths = range(DEPTH, least, -1)
    total, *met = found.agg(F.sum(stands_for), *(
        F.sum(stands_for * chance_to_meet(F.col("alike"), n)).alias(f"met_{n}") for n in lengths)).first()
    for n, m in zip(lengths, met, strict=True):
        if (m or 0) + chance_to_meet(similarity, n) >= recall * ((total or 0) + 1):
            return n
    return least


def _blocks() -> F.Column:
    """Number of blocks of bounded size for a group of texts."""
    return F.greatest(F.ceil(F.sum("size") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_TEXTS)).cast("int")


def groups_to_compare(met: DataFrame, texts: DataFrame) -> DataFrame:
    """The groups in which texts are compared, all with all: ``node``, ``group`` and ``tree``.

    Texts that hang together through others are one group if that moves fewer n-grams than to compare
    them prefix by prefix. So a few texts move once, while a long chain of texts, each
    similar to the next alone, costs no more than its prefixes.
    """
    edges = met.where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    members = connected_components(edges)
    together = members.join(texts.select("node", "size"), "node")
    large = together.groupBy("root").agg(_blocks().alias("blocks"), F.sum("size").alias("ngrams")).where("blocks > 1")
    apart = met.join(together, "node").join(large.select("root"), "root", "left_semi")
    moved = apart.groupBy("root", "group").agg(_blocks().alias("blocks"), F.sum("size").alias("ngrams")) \
        .groupBy("root").agg(F.sum(F.col("blocks") * F.col("ngrams")).alias("moved"))
    by_prefix = large.join(moved, "root").where(F.col("moved") < F.col("blocks") * F.col("ngrams")).select("root").checkpoint()
    return members.join(by_prefix, "root", "left_anti").select("node", F.col("root").alias("group"), F.lit(0).alias("tree")) \
        .union(apart.join(by_prefix, "root", "left_semi").select("node", "group", "tree"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Near-duplicate class and number of links of every row with an id.

    Returns ``doc_id``; ``class_id``, the smallest id among all texts linked to this one directly
    or through others; ``copy_of``, the smallest id with the same set of 5-grams; ``n_links``, the
    rows similar to this one, copies included. Texts that are null or have no word link to nothing.
    Repeated rows count as copies of each other; rows without an id are left out.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    sketched = arrow_udf(sketch, "struct<size:int,node:bigint,signatures:binary>")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    stored = _store(docs.select("doc_id", sketched(F.col("text")).alias("s")).select("doc_id", "s.*"), work, "sketches")
    texts = _store(stored.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("signatures").alias("signatures")), work, "texts")

    # Sorted by signature, so that equal prefixes of any length are neighbours and combine before they move.
    trees = texts.select("node", "signatures", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    signature = F.col("signatures").substr(F.col("tree") * DEPTH + 1, F.lit(DEPTH))
    order = ["tree", "signature", "node"]
    forest = _store(trees.select("node", "tree", signature.alias("signature")).repartitionByRange(*order)
                    .sortWithinPartitions(*order), work, "forest")
    length = shortened_length(forest, texts, similarity, recall)
    met = _store(meetings(forest, length), work, "meetings")

    members = _store(groups_to_compare(met, texts), work, "groups").join(texts, "node")
    sizes = _store(members.groupBy("group").agg(_blocks().alias("blocks"), F.sum("size").alias("ngrams")), work, "sizes")
    packs = (sizes.where("blocks = 1").agg(F.sum("ngrams")).first()[0] or 0) // (3 * BLOCK_NGRAMS) + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = members.join(sizes.drop("ngrams"), "group").withColumn("own", own) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"first": F.least("own", "with"), "second": F.greatest("own", "with"),
                      "pack": F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs)))
                      .otherwise(F.col("group"))}) \
        .select("doc_id", "node", "group", "tree", "copies", "signatures", "own", "first", "second", "pack",
                (F.col("blocks") > 1).alias("split"))
    compared = _store(
        units.join(docs, "doc_id").groupBy("split", "pack", "first", "second")
        .applyInArrow(lambda t: compare_block(t, similarity, length), "node bigint, links bigint, root bigint"),
        work, "compared")

    linked = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.where("node > root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = texts.select("node", "doc_id", "copies").join(linked, "node", "left").join(roots, "node", "left") \
        .select("node", F.col("doc_id").alias("copy_of"), F.coalesce("root", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = classes.groupBy("root").agg(F.min("copy_of").alias("class_id"))
    found = stored.select("doc_id", F.when(F.col("size") > 0, F.col("node")).alias("node")) \
        .join(classes.join(named, "root"), "node", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                        F.coalesce("copy_of", "doc_id").alias("copy_of"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _store(df: DataFrame, work: str, name: str) -> DataFrame:
    """Write an intermediate result to the job's own folder and read it back."""
    df.write.parquet(f"{work}/{name}")
    return df.sparkSession.read.parquet(f"{work}/{name}")


def one_per_class(docs: DataFrame) -> DataFrame:
    """Keep, of each class of near-duplicates, the document with the smallest id.

    Rows with the same id but other texts are documents of their own. Of rows that repeat both id
    and text one stays; rows without an id all stay.
    """
    content = F.xxhash64("text").alias("_content")
    named = docs.where("doc_id IS NOT NULL").select(F.struct("doc_id", content).alias("doc_id"), "text")
    gone = near_duplicates(named).where("class_id <> doc_id").select("doc_id.*").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.withColumn("_content", content).join(gone, ["doc_id", "_content"], "left_anti").withColumn("_unnamed", unnamed)
    return kept.dropDuplicates(["doc_id", "_content", "_unnamed"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
