"""Repair of conversations against a search of all edits, on messages made up for the tests."""

import hashlib
import random
import re

from martkit.llm import chat_repair
from martkit.llm.chat_repair import Edit, Message, cheapest_edits


def search(messages):
    """Cost and letters of the cheapest edits, keeping every sequence of edits there is."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(paths):
        paths = dict(paths)
        for _ in range(3):
            for (last, letters), cost in list(paths.items()):
                for role in follow[last].replace("s", ""):
                    key = role, letters + "I"
                    paths[key] = min(cost + 2, paths.get(key, 10 ** 6))
        return paths

    paths = insert({("", ""): 0})
    for m in messages:
        new = {}
        for (last, letters), cost in paths.items():
            ways = [(last, "D", 3)]
            if m.fault not in ("blank", "duplicate"):
                late = m.fault == "truncated"
                ways += [(r, "K", late) if r == (m.role or " ")[0] else (r, "R", 2 + late) for r in follow[last]
                         if r == (m.role or " ")[0] or r != "s"]
            for role, letter, price in ways:
                key = role, letters + letter
                new[key] = min(cost + price, new.get(key, 10 ** 6))
        paths = insert(new)
    return min((cost, letters) for (last, letters), cost in paths.items() if last in ("", "a"))


def test_edits_are_the_cheapest_and_of_those_the_first():
    draw = random.Random(3)
    for _ in range(200):
        messages = [Message(i, draw.choice(["user", "assistant", "system", "tool", None]), "x",
                            draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for i in range(draw.randrange(6))]
        *edits, cost = cheapest_edits(messages)
        letters = "".join(e.letter for e in edits)
        assert (cost, letters) == search(messages)
        roles = "".join(e.role[0] for e in edits if e.letter != "D")
        assert re.fullmatch("(s?(ua)+)?", roles)
        assert [e.message for e in edits if e.letter != "I"] == messages


def test_long_conversations_stream():
    def endless():
        for i in range(200_000):
            seen[0] = i
            yield Message(i, "user" if i % 2 == 0 else "assistant", "x.")
    seen = [0]
    behind = 0
    for i, edit in enumerate(cheapest_edits(endless())):
        if isinstance(edit, Edit):
            assert edit.letter == "K"
            behind = max(behind, seen[0] - i)
    assert behind < 10


def test_audit_and_messages(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (1, 4, "assistant", "Hello"), (1, None, "system", " "),
            (2, 5, "user", None), (3, 1, "user", "Why?"), (4, 2, None, "No role."), (None, 1, "user", "Lost."), (5, 1, "assistant", "x" * 100_000)]
    chats = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in chat_repair.repair_audit(chats).collect()}
    assert got == {1: (2, 1, 1, 1, 1, 7, "DKKD"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 0, 0, 0, 0, 3, "D"),
                   None: (0, 0, 0, 0, 0, 2, "KI"), 5: (0, 0, 0, 1, 0, 3, "D")}
    left = chat_repair.repaired_messages(chats).where("conv_id IN (1, 3)").orderBy("conv_id", "place").collect()
    assert [tuple(r)[1:] for r in left] == [(1, "K", 0, "user", "Hi."), (2, "K", 1, "assistant", "Hello"),
                                            (1, "K", 1, "user", "Why?"), (2, "I", None, "assistant", "")]
    digest = [r for r in chat_repair.repair_audit(chats).collect() if r["conv_id"] == 3][0]["repaired_sha256"]
    assert digest == hashlib.sha256(b"user:Why?\nassistant:").hexdigest()
    assert chat_repair.repair_audit(chats.where("false")).collect() == []
