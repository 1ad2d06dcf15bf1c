"""Near-duplicates, benchmark leaks and nearest vectors against brute force, on rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm import decontamination, near_duplicates, neighbours
from martkit.llm.components import connected_components

VOCABULARY = [a + b for a in "bcdfghklmnprst" for b in ("a", "ei", "o", "un", "ist")]


def text(draw, n):
    return " ".join(draw.choices(VOCABULARY, k=n))


def changed(draw, words, edits):
    words = words.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
    return " ".join(words)


def brute_force_classes(docs):
    grams = {}
    for i, t in docs:
        w = (t or "").lower().split()
        grams[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = {i: {j for j in grams if i != j and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])}
             for i in grams}
    classes = {}
    for i in sorted(grams):
        todo = [] if i in classes else [i]
        while todo:
            j = todo.pop()
            if j not in classes:
                classes[j] = i
                todo += links[j]
    return {i: (classes[i], len(links[i])) for i in grams}


def near_rows():
    draw = random.Random(4)
    docs = []
    for _ in range(12):
        base = text(draw, draw.randint(30, 200))
        docs += [base, base.upper(), *(changed(draw, base, draw.randint(1, 6)) for _ in range(4))]
    many = text(draw, 120)
    docs += [changed(draw, many, 1) for _ in range(60)] + [many] * 5
    docs += [None, "", "...", "one two", "One, two!", "one two three"]
    return list(enumerate(docs))


def check_near(spark, docs):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, node string, size int")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(table).collect()}
    expected = brute_force_classes([(i, (t or "").replace(",", "").replace("!", "").replace(".", "")) for i, t in docs])
    assert got == expected


def test_near_duplicates_match_brute_force(spark):
    check_near(spark, near_rows())


def test_groups_split_over_several_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    check_near(spark, near_rows())


def chain_rows(n=150):
    """Made-up texts, each similar to the next one alone."""
    draw = random.Random(8)
    words = [f"w{draw.randrange(10 ** 9)}" for _ in range(100 + 10 * n)]
    return [(i, " ".join(words[10 * i:10 * i + 100])) for i in range(n)]


def test_long_chains_are_compared_by_prefix(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    docs = chain_rows()
    check_near(spark, docs)
    nodes = spark.createDataFrame([(i, t) for i, t in docs], "doc_id bigint, text string").select(
        arrow_udf(near_duplicates.sketch, "struct<size:int,node:bigint,signatures:binary>")("text").alias("s")).select("s.*")
    forest = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("tree"), "signatures").select(
        "node", "tree", F.expr("substring(signatures, tree * 12 + 1, 12)").alias("signature"))
    groups = near_duplicates.groups_to_compare(near_duplicates.meetings(forest, 6), nodes)
    pairs = groups.groupBy("group").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert pairs < 40 * len(docs) < len(docs) ** 2 / 3


def test_prefixes_are_shortened_only_as_far_as_the_links_need(spark):
    draw = random.Random(4)
    exact = near_duplicates.least_length()
    assert near_duplicates.chance_to_meet(0.8, exact) >= near_duplicates.RECALL > near_duplicates.chance_to_meet(0.8, exact + 1)
    lengths = []
    for edits in (1, 10):
        base = [text(draw, 400) for _ in range(600)]
        rows = [(t,) for b in base for t in (b, changed(draw, b, edits))]
        texts = spark.createDataFrame(rows, "text string").select(
            arrow_udf(near_duplicates.sketch, "struct<size:int,node:bigint,signatures:binary>")("text").alias("s")).select("s.*")
        forest = texts.select("node", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("tree"), "signatures").select(
            "node", "tree", F.expr("substring(signatures, tree * 12 + 1, 12)").alias("signature"))
        lengths.append(near_duplicates.shortened_length(forest, texts, 0.8, near_duplicates.RECALL))
    assert lengths[0] > lengths[1] >= exact


def test_near_duplicates_in_scripts_without_blanks(spark):
    draw = random.Random(1)
    chinese = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(300))
    docs = spark.createDataFrame([(1, chinese), (2, chinese[:150] + "水" + chinese[151:]), (3, chinese[::-1])], "doc_id bigint, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_one_document_of_each_class_stays(spark):
    rows = [(3, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (5, "other words here"), (None, "a b c d e f"),
            (7, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4], rows[5], rows[6]], key=str)
    assert near_duplicates.near_duplicates(docs.where("false")).collect() == []


def test_texts_that_share_an_id_are_kept_or_dropped_each_for_itself(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "only here and nowhere else"), (3, "first of two texts"),
            (3, "second text with this id"), (3, "Second text, with this id!"), (4, "..."), (4, None)]
    kept = near_duplicates.one_per_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    same = [r for r in kept if (r["text"] or "").lower().startswith("second")]
    assert len(same) == 1 and {tuple(r) for r in kept if r not in same} == {rows[i] for i in (0, 2, 3, 6, 7)}
    assert len(kept) == 6


def test_components_of_paths_circles_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, 2), (2, 3), (3, 1), (7, 7)] + [(900, i) for i in range(901, 950)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 3: 1} | {i: 900 for i in range(900, 950)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance_to_any_part():
    draw = random.Random(2)
    for _ in range(200):
        a, b = (np.array(draw.choices(range(4), k=draw.randint(1, 7)), np.uint64) for _ in range(2))
        best = min(edit_distance(a.tolist(), b[i:j].tolist()) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
        assert decontamination.edit_distance(a, b)[0] == best


def test_edited_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    draw = random.Random(9)
    items = [(i, text(draw, draw.randint(12, 70))) for i in range(150)]
    docs, expected = [], set()
    for i, t in items:
        words = len(t.split())
        docs.append((i, f"{text(draw, 40)} {changed(draw, t, int(words * draw.choice([0, 0.05, 0.1])))} {text(draw, 40)}"))
        expected.add((i, i))
    docs += [(1000 + i, text(draw, 300)) for i in range(100)] + [(2000, None), (2001, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame([*items, (None, None), (500, "too short"), (501, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(table, benchmark).collect()}
    assert got <= expected and len(got) >= 0.95 * len(expected)
    clean = decontamination.without_leaks(table, benchmark)
    assert clean.columns == table.columns and clean.count() == len(docs) - len({d for d, _ in got})
    assert decontamination.benchmark_leaks(table, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("words", [8, 16, 32, 64, 200])
def test_items_with_a_fifth_of_their_words_edited_are_found(words):
    draw = random.Random(words)
    items = [text(draw, words).split() for _ in range(100)]
    index = decontamination.BenchmarkIndex(list(range(100)), [" ".join(i) for i in items])
    docs = []
    for item in items:
        edited = list(item)
        for _ in range(words // 5):
            at = draw.randrange(len(edited))
            edited[at:at + draw.choice([0, 1, 1])] = draw.choices(VOCABULARY, k=draw.choice([0, 1]))
        docs.append(" ".join([text(draw, 30), *edited, text(draw, 30)]))
    found = [any(m["item_id"] == i for m in matches) for i, matches in enumerate(index.find(pa.array(docs)))]
    assert sum(found) >= 95


def test_short_items_are_found_with_at_most_one_edit():
    index = decontamination.BenchmarkIndex([1, 2, 3, 4], ["What is two plus two?", "Paris", "what is two", ""])
    docs = ["So: what is TWO plus two, Paris? Paris!", "what is two plus one", "what is", "two plus two paris1", None, "what", "is two"]
    found = index.find(pa.array(docs))
    assert [[(m["item_id"], m["first_word"], m["distance"]) for m in f] for f in found] \
        == [[(1, 1, 0), (2, 6, 0), (3, 1, 0)], [(1, 0, 1), (3, 0, 0)], [], [], [], [], []]
    draw = random.Random(4)
    for size in (5, 6, 7):
        item = text(draw, size)
        index = decontamination.BenchmarkIndex([1], [item])
        edited = [f"{text(draw, 9)} {' '.join(w)} {text(draw, 9)}" for k in range(size) for words in [item.split()]
                  for w in (words[:k] + ["other"] + words[k + 1:], words[:k] + words[k + 1:], [*words[:k], "more", *words[k:]])]
        assert all(index.find(pa.array(edited)))


def test_items_in_scripts_without_blanks_are_found_by_characters():
    item = "水在标准大气压下的沸点是多少摄氏度"
    index = decontamination.BenchmarkIndex([1, 2, 3], [item, "น้ำเดือดที่อุณหภูมิเท่าไร", "首都"])
    docs = [f"问题：{item}？请回答。", f"abc{item.replace('标准', '正常')}xyz", "ถามว่าน้ำเดือดที่อุณหภูมิเท่าไรครับ", "法国的首都是哪里", "水在标准的杯子里"]
    assert [[m["item_id"] for m in f] for f in index.find(pa.array(docs))] == [[1], [1], [2], [3], []]


def test_benchmark_in_several_blocks_gives_the_same_matches(spark):
    draw = random.Random(3)
    items = [(i, text(draw, 20)) for i in range(30)]
    table = spark.createDataFrame([(i, f"x y {t} z") for i, t in items], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = table.select("doc_id", decontamination.benchmark_matches(benchmark, block_bytes=500)("text").alias("m"))
    assert all([m["item_id"] for m in r["m"]] == [r["doc_id"]] for r in found.collect())


def test_nearest_vectors_reach_the_recall(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5001, [0.0] * 24, 0), (5002, [float("nan")] * 24, 0), (5003, [None] * 24, 0), (5004, [1.0], 0),
           (None, [1.0] * 24, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(score, 9))) if i != q][:10]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 10 and all(abs(s - score[i]) < 1e-9 for i, s in found)
    assert hits >= 0.95 * 10 * len(got)


def test_equal_vectors_are_ordered_by_id(spark):
    draw = np.random.default_rng(8)
    same = draw.normal(size=33)
    rows = [(i, (same if 100 <= i < 160 else draw.normal(size=33) * 0.1).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id = 120"), 40).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [i for i in range(100, 141) if i != 120]


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest(table.where("false"), table).collect() == []
