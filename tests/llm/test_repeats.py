"""Repeated passages against a search of every window, on texts made up for the tests."""

import random

import pytest

from martkit.llm import repeats


def expected(rows):
    """Numbers of words and removed words, and the kept words, by a table of all windows."""
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for a in range(len(words) - 12):
            key = tuple(words[a:a + 13])
            first[key] = min(i, first.get(key, i)) if i is not None else first.get(key, 1 << 60)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {b for a in range(len(words) - 12) if i is not None and first[tuple(words[a:a + 13])] < i for b in range(a, a + 13)}
        out.append((i, len(words), len(gone), b" ".join(w for a, w in enumerate(words) if a not in gone).decode()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(5)
    word = lambda: draw.choice(["la", "de", "Über", "x", "tree", "日本", "a b"]) + str(draw.randrange(40))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 30, 200)]
    rows = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(draw.randrange(20))) if draw.random() < 0.5 else draw.choice(passages) for _ in range(4)]
        rows.append((i, draw.choice([" ", "\n", "\t \r"]).join(parts)))
    rows += [(i, passages[3]) for i in (130, 131, 132)]  # copies of a whole text, and of one that is too short
    rows += [(i, passages[0]) for i in (133, 134)]
    rows += [(140, "x " * 500), (141, "y x " * 30 + "x " * 300), (142, "x y " * 200)]  # words that repeat without end
    rows += [(150, passages[4]), (150, passages[4] + " end"), (150, passages[4])]  # one id on several rows
    return rows + [(160, None), (161, ""), (162, " \n"), (None, passages[4])]


@pytest.mark.parametrize("common", [10_000, 3])
def test_repeated_words_are_those_of_a_search_of_every_window(spark, made_up, common):
    docs = spark.createDataFrame([(i, t, "z", 1, "z") for i, t in made_up], "doc_id bigint, text string, content string, start int, kept string")
    got = sorted((tuple(r) for r in repeats.without_repeats(docs, common).collect()), key=str)
    assert got == expected(made_up)


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_factors_go_on_across_their_ends():
    words = [b"%d" % i for i in range(40)]
    sources = words[:20], words[10:40]  # no source has all, but every window stands in one of them
    index = {b" ".join(s[i:i + 13]): (s, i) for s in sources for i in range(len(s) - 12)}
    assert {b for a, e in repeats.factor(words, index) for b in range(a, e)} == set(range(40))
    assert repeats.factor([b"no"] * 5, index) == []
