import random

from martkit.operators.chains import resolve_roots


def brute(parents):
    out = {}
    for start in parents:
        seen, cur, depth = {start}, start, 0
        while True:
            p = parents[cur]
            if p is None or p == cur or p not in parents:
                out[start] = (cur, depth)
                break
            if p in seen:
                out[start] = (None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def test_roots_match_brute_force(spark):
    rng = random.Random(3)
    parents = {}
    for i in range(1, 400):
        roll = rng.random()
        if roll < 0.1:
            parents[i] = None
        elif roll < 0.15:
            parents[i] = i
        elif roll < 0.2:
            parents[i] = 10_000 + i
        else:
            parents[i] = rng.randint(1, 399)
    # a long chain and a cycle, made up for the test
    for i in range(1000, 1300):
        parents[i] = i + 1
    parents[1300] = None
    parents[2000], parents[2001], parents[2002] = 2001, 2002, 2000
    parents[2003] = 2000
    df = spark.createDataFrame(list(parents.items()), "customer_id bigint, bill_to bigint")
    got = {r.customer_id: (r.root_customer_id, r.depth)
           for r in resolve_roots(df, "customer_id", "bill_to").collect()}
    assert got == brute(parents)
    assert got[1000] == (1300, 300)
    assert got[2003] == (None, None)
