"""Archives, token files and tool chats, on rows made up for the tests."""

import hashlib
import json

import numpy as np

from martkit.llm import archives, token_counts, tool_chats
from martkit.llm.archives import Gap, Record, gzip_member, salvage


def plain(page, payload):
    """An uncompressed record with its checksums."""
    digest = hashlib.sha1(payload).hexdigest()
    member = archives.write_record(page, "http://x.example/", payload, len(payload), digest)
    return archives._inflate(member, 0)[0]


def test_archives_round_trip_with_revisits(spark, scratch):
    long = "é<p>" * 400
    pages = [(1, "http://a b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
             (7, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n"), (8, "u", "z" * 17_000_000), (None, "u", "x")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, digest string")
    archives.write_archives(table, f"{scratch}/warc")
    rows = {r["record_id"]: r for r in archives.read_archives(spark, f"{scratch}/warc").collect()}
    assert len(rows) == 8 and all(r["fault"] is None for r in rows.values())
    for page, _, html in pages[:8]:
        r, payload = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["record_type"] == ("revisit" if page == 1 else "response")
        assert r["payload"] == (None if page == 1 else payload)
    assert rows["<urn:page:1>"]["refers_to"] == "<urn:page:2>" and " " not in rows["<urn:page:1>"]["uri"]


def test_salvage_recovers_later_records_and_reports_gaps():
    # Deliberately damaged archives.
    records = [plain(i, bytes([65 + i]) * 50) for i in range(4)]
    members = [gzip_member(r) for r in records]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    found = list(salvage(members[0] + bytes(broken) + b"junk" + members[2] + records[3]))
    assert [type(x) for x in found] == [Record, Gap, Record, Record]
    assert (found[1].start, found[1].end) == (len(members[0]), len(members[0]) + len(broken) + 4)
    assert found[2].block.endswith(b"C" * 50) and found[3].block.endswith(b"D" * 50)
    wrong = records[1].replace(b"BBB", b"BXB", 1)
    found = list(salvage(records[0] + wrong + records[2][:-30]))
    assert [type(x) for x in found] == [Record, Gap] and found[1].reason == "wrong block digest"
    assert list(salvage(b"")) == [] and list(salvage(b"nothing")) == [Gap(0, 7, "no version line")]


def test_records_with_long_addresses_are_read_back():
    url = "http://x.example/?" + "q" * 200_000
    member = archives.write_record(1, url, b"page", 4, hashlib.sha1(b"page").hexdigest())
    found = list(salvage(member + archives._inflate(member, 0)[0] + member))
    assert [type(x) for x in found] == [Record] * 3 and {x.fields["warc-target-uri"] for x in found} == {url}


def test_long_headers_behind_damage_are_read_back():
    # A deliberately damaged archive.
    long = archives._inflate(archives.write_record(1, "http://x.example/" + "y" * 100_000, b"page", 4, hashlib.sha1(b"page").hexdigest()), 0)[0]
    cut = plain(2, b"z" * 50)[:60]
    found = list(salvage(cut + long + plain(3, b"last")))
    assert [type(f) for f in found] == [Gap, Record, Record] and found[1].block.endswith(b"page")


def test_token_counts_across_blocks(spark, scratch):
    draw = np.random.default_rng(8)
    counts = [[0, 5, 0, 0, 40, 1], [7], [300, 2, 0]]
    expected = {}
    for n, sizes in enumerate(counts):
        ids = np.concatenate([np.append(draw.integers(0, 900, s), 999) for s in sizes]).astype("<u2")
        if n == 2:
            ids = np.append(ids, [1, 2, 3]).astype("<u2")  # no separator at the end
        ids.tofile(f"{scratch}/{n}.bin")
        expected[f"{n}.bin"] = [(i, s, True) for i, s in enumerate(sizes)] + [(3, 3, False)] * (n == 2)
    open(f"{scratch}/empty.bin", "wb").close()
    for block in (2, 7, 64, 1 << 20):
        got = {}
        for r in token_counts.token_counts(spark, scratch, 999, block_bytes=block).orderBy("path", "doc_no").collect():
            got.setdefault(r["path"].rpartition("/")[2], []).append((r["doc_no"], r["n_tokens"], r["closed"]))
        assert got == expected


TOOLS = [("search", "query", "string", True), ("search", "limit", "integer", False)]
MESSAGES = "conv_id bigint, turn int, role string, text string, call_id string, tool string, arguments string, uses string"


def test_tool_chats_link_order_and_validate(spark):
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "assistant", None, "b", "search", '{"query": "x", "limit": 2}', "a"),
        (1, 2, "assistant", None, "a", "search", '{"limit":"2","z":1}', None),
        (1, 3, "tool", "found", "b", None, None, None), (1, 3, "tool", "found", "a", None, None, None),
        (2, 0, "assistant", None, "p", "search", '{"query":"x"}', "q"), (2, 1, "assistant", None, "q", "none", "{}", "p"),
        (2, 2, "tool", "?", "lost", None, None, None), (2, 3, "assistant", None, "r", "search", "[1", None),
        (None, None, None, None, None, None, None, None)]
    messages, tools = spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(
        TOOLS, "tool string, parameter string, type string, required boolean")
    got = {(r["conv_id"], r["role"], r["call_id"]): r for r in tool_chats.format_tool_chats(messages, tools).collect()}
    assert len(got) == len(rows)
    level = lambda *k: got[k]["level"]
    assert [level(1, "assistant", "a"), level(1, "tool", "a"), level(1, "assistant", "b"), level(1, "tool", "b")] == [0, 1, 2, 3]
    assert got[1, "assistant", "b"]["faults"] == ""
    assert got[1, "assistant", "a"]["faults"] == "missing argument query; unknown argument z; wrong type of limit"
    assert got[2, "assistant", "p"]["faults"] == "circular use; no result" and level(2, "assistant", "p") is None
    assert got[2, "assistant", "q"]["faults"] == "circular use; no result; unknown tool"
    assert got[2, "tool", "lost"]["faults"] == "no call"
    assert got[2, "assistant", "r"]["faults"] == "arguments are no JSON object; no result"
    line = got[1, "assistant", "b"]["line"]
    assert json.loads(line)["arguments"] == '{"limit":2,"query":"x"}' and list(json.loads(line)) == sorted(json.loads(line))
    assert json.loads(got[1, "tool", "b"]["line"])["tool"] == "search"
    assert tool_chats.format_tool_chats(messages.where("false"), tools.where("false")).collect() == []


def test_whole_numbers_are_integers_in_any_spelling(spark):
    # Made-up calls with numbers in many spellings.
    good, bad = ["1", "1.0", "1e2", "-3.000", "12345678901234567890", "0"], ["1.5", '"1"', "1e-2", "true", "[1.0]"]
    note = 'said "1.0" \\\\ ' * 20_000
    rows = [(1, i, "assistant", None, str(i), "count", json.dumps({"note": note})[:-1] + f', "limit": {n}}}', None) for i, n in enumerate(good + bad)]
    tools = spark.createDataFrame([("count", "limit", "integer", True), ("count", "note", "string", True)],
                                  "tool string, parameter string, type string, required boolean")
    got = {r["turn"]: r for r in tool_chats.format_tool_chats(spark.createDataFrame(rows, MESSAGES), tools).collect()}
    assert [("wrong type" in got[i]["faults"]) for i in range(len(rows))] == [False] * len(good) + [True] * len(bad)
    arguments = [json.loads(got[i]["line"])["arguments"] for i in range(len(rows))]
    assert all(json.loads(a)["note"] == note for a in arguments)
    assert [a[:a.index(',"note"')] for a in arguments[:4]] == ['{"limit":1', '{"limit":1', '{"limit":100', '{"limit":-3']
