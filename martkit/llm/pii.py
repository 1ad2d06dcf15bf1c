"""Personal data in text: fixed patterns, plus spans found by weak supervision.

Four simple labelers (format, value, gazetteer, context) vote on every candidate
span. Nobody labels spans by hand: expectation-maximisation estimates from all
votes how reliable each labeler is and how likely each span is personal data.
These estimates train the span classifier that decides in the end. E-mail
addresses, IP addresses, payment cards and phone numbers that match their fixed
patterns are always reported, whatever the classifier says.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import pieces
from martkit.sources.tables import read_table

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "secret", "account")
LABELERS = 4
NO, ABSTAIN, YES = 0, 1, 2
SIZES = (8, 12, 16, 20, 32, 40, 64)

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that begin at a run's first digit: the same matches, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9_-]*")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN_PART = LOCAL_PART - frozenset(".%+")

# Top-level domains, payment card prefixes and country codes in wide use.
DOMAINS = {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "info", "eu"}
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
COUNTRY_CODES = ("1", "7", "33", "34", "39", "44", "49", "52", "55", "61", "81", "82", "86", "91")
# Words that announce a kind of personal data.
KEYWORDS = {
    "email": ("mail", "contact", "write to"), "ip": ("ip", "address", "host"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "tel", "call", "fax", "mobile"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "apikey", "key", "bearer"),
    "account": ("account", "iban", "card", "number"),
}


class Span(NamedTuple):
    """A candidate: code point offsets, whether it matches a fixed pattern, and its features."""

    kind: str
    start: int
    end: int
    base: bool
    pattern: int


def luhn(digits: str) -> bool:
    """Whether a digit string passes the payment card checksum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their @ so that long words cost nothing."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append((start, floor := m.end()))
        at = text.find("@", max(at + 1, floor))
    return found


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _secrets(text: str) -> list[tuple[int, int]]:
    """Long tokens that mix letters with digits."""
    found, at = [], 0
    while m := DIGIT.search(text, at):
        start, at = m.start(), TOKEN.match(text, m.start()).end()
        while start and text[start - 1] in TOKEN_PART:
            start -= 1
        if at - start >= 20 and not text[start:at].replace("-", "").replace("_", "").isdigit():
            found.append((start, at))
    return found


def candidates(text: str) -> list[Span]:
    """All candidate spans of a text; those that match a fixed pattern first in their kind."""
    raw = [("email", a, b, True) for a, b in emails(text)]
    if DIGIT.search(text):
        raw += [("ip", *m.span(), True) for m in IP.finditer(text) if all(map(_octet, m[0].split(".")))]
        for m in DIGITS.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19:
                valid = luhn(digits)
                raw.append(("card" if valid else "account", *m.span(), valid))
        raw += [("phone", *m.span(), True) for m in PHONE.finditer(text)
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        raw += [("secret", a, b, False) for a, b in _secrets(text)]
    taken = sorted((a, b) for _, a, b, base in raw if base)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return [Span(k, a, b, base, _features(text, k, a, b)) for k, a, b, base in raw
            if base or free(a, b)]


def _votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    span, before = text[start:end], text[max(0, start - 24):start].lower()
    digits = "".join(c for c in span if c in "0123456789")
    announced = any(k in before for k in KEYWORDS[kind])
    attached = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    shape = value = known = ABSTAIN
    if kind == "email":
        value = YES if span.rpartition(".")[2].isalpha() else NO
        known = YES if span.rpartition(".")[2].lower() in DOMAINS else NO
    elif kind == "ip":
        value = NO if digits[:1] == "0" or span.startswith(("127.", "10.", "192.168.")) else YES
    elif kind == "phone":
        shape = YES if re.search(r"[ ().-]", span) else ABSTAIN
        known = YES if digits.startswith(COUNTRY_CODES) else NO
    elif kind == "secret":
        shape = YES if re.fullmatch(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})|AKIA[0-9A-Z]{16}", span) else ABSTAIN
        share = [n / len(span) for n in Counter(span).values()]
        value = YES if -sum(p * math.log2(p) for p in share) >= 3 else NO
        known = YES if announced else NO
    else:
        shape = YES if re.fullmatch(r"[0-9]{16}|(?:[0-9]{4}[ -]){3}[0-9]{4}", span) else NO
        value = YES if kind == "card" else NO
        known = YES if digits.startswith(CARD_PREFIXES) else NO
    context = NO if attached else YES if announced else ABSTAIN
    return shape, value, known, context


def _features(text: str, kind: str, start: int, end: int) -> int:
    """Kind, votes and size class as one number."""
    code = KINDS.index(kind)
    for vote in _votes(text, kind, start, end):
        code = code * 3 + vote
    return code * (len(SIZES) + 1) + sum(end - start > s for s in SIZES)


PATTERNS = len(KINDS) * 3 ** LABELERS * (len(SIZES) + 1)


def _decode(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes (one column per labeler) and size classes of feature numbers."""
    rest, size = np.divmod(patterns, len(SIZES) + 1)
    votes = np.stack([rest // 3 ** k % 3 for k in range(LABELERS - 1, -1, -1)], axis=1)
    return rest // 3 ** LABELERS, votes, size


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over votes: probability of each row, accuracy of each labeler.

    An abstention says nothing. Labelers count as better than chance, which settles
    which of the two hidden classes is personal data.
    """
    cast, yes = votes != ABSTAIN, votes == YES
    truth = np.clip(0.5 + 0.2 * (votes - 1).sum(axis=1), 0.1, 0.9)
    accuracy = np.full(LABELERS, 0.7)
    for _ in range(rounds):
        agreed = np.where(yes, truth[:, None], 1 - truth[:, None]) * cast
        weight = counts[:, None]
        accuracy = np.clip(((agreed * weight).sum(axis=0) + 1.4) / ((cast * weight).sum(axis=0) + 2), 0.55, 0.98)
        prior = np.clip((truth * counts).sum() / counts.sum(), 0.2, 0.8)
        odds = np.log(accuracy / (1 - accuracy))
        truth = _sigmoid(np.log(prior / (1 - prior)) + (np.where(yes, odds, -odds) * cast).sum(axis=1))
    return truth, accuracy


def train_span_classifier(counts: dict[int, int], steps: int = 400) -> np.ndarray:
    """Probability of being personal data for every feature number, from candidate counts."""
    seen = np.array(sorted(counts), np.int64)
    if len(seen) == 0:
        return np.zeros(PATTERNS)
    weight = np.array([counts[p] for p in seen.tolist()], float)
    truth, _ = estimate_labels(_decode(seen)[1], weight)

    def inputs(patterns):
        kind, votes, size = _decode(patterns)
        blocks = [kind[:, None] == np.arange(len(KINDS)), size[:, None] == np.arange(len(SIZES) + 1)]
        return np.hstack([*blocks, *(votes[:, j, None] == np.arange(3) for j in range(LABELERS))]).astype(float)

    x, share = inputs(seen), weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 2.0 * (x.T @ (share * (_sigmoid(x @ w) - truth)) + 1e-4 * w)
    return _sigmoid(inputs(np.arange(PATTERNS)) @ w)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_span_classifier(docs: DataFrame) -> np.ndarray:
    """Train on the candidates of all texts; only counts per feature number leave the tasks."""
    features = arrow_udf(lambda t: pa.array([[s.pattern for s in candidates(x or "")] for _, p in pieces(t)
                                             for x in p.to_pylist()], pa.list_(pa.int32())), "array<int>")
    counts = docs.select(F.explode(features(F.col("text"))).alias("pattern")).groupBy("pattern").count()
    return train_span_classifier({r["pattern"]: r["count"] for r in counts.collect()})


def find_spans(text: str, classifier: np.ndarray, threshold: float = 0.5) -> list[Span]:
    """Spans of personal data by kind, then start."""
    found = [s for s in candidates(text) if s.base or classifier[s.pattern] >= threshold]
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


SPAN = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def spans_column(classifier: np.ndarray):
    """A column function from text to its spans; null texts have none."""
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_spans(x or "", classifier)]
                         for _, p in pieces(texts) for x in p.to_pylist()], _SPAN)
    return arrow_udf(spans, SPAN)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans merge."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redact_column(classifier: np.ndarray):
    """A column function that takes personal data out of texts; null stays null."""
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([x and redact(x, find_spans(x, classifier))
                         for _, p in pieces(texts) for x in p.to_pylist()], pa.string())
    return arrow_udf(clean, "string")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id`` and ``found``, the spans of its whole text. Repeated rows stay repeated."""
    return docs.select("doc_id", spans_column(fit_span_classifier(docs))(F.col("text")).alias("found"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of personal data in all documents, with the places of all spans."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("found", lambda s: s.base)
    number = lambda kind: F.size(F.filter("found", lambda s: s.base & (s.kind == kind))).cast("long")
    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in BASE),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
