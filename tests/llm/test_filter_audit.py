"""Effects of filters against applying them one after the other, on documents made up for the tests."""

import re
from itertools import permutations

from martkit.llm import filter_audit


def fails(doc, docs):
    i, text, _ = doc
    words = re.findall(rb"[^ \t-\r]+", text.encode())
    return {name for name, bad in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and t == text for j, t, _ in docs)}.items() if bad}


def test_every_order_and_step(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \n", "a b", long, long, long + " #", "x " * 70, "X " * 70, long.upper(), "É" * 3 + long, "a&b " * 60, long]
    rows = [(i, t, ["web", "book", None, ""][i % 4]) for i, t in enumerate(texts * 3)] + [(None, long, "web"), (4, long, "web"), (4, long, "web")]
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 39, 3)}
    docs = spark.createDataFrame([(*r, "z", True) for r in rows], "doc_id bigint, text string, source string, part string, A boolean")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(0, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
           for r in filter_audit.filter_audit(filter_audit.with_failures(docs), labels).collect()}

    plain = [(i, t or "", s or "") for i, t, s in rows]
    failed = [fails(d, plain) for d in plain]
    expected, shapley = {}, {}
    for part in {s for _, _, s in plain}:
        for order in permutations("ABCDE"):
            left = [(d[0], f) for d, f in zip(plain, failed) if d[2] == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in everything) - len(gone), sum(f == {name} for _, f in everything),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_audit(filter_audit.with_failures(docs), labels).count() == 0
