"""Language identification with a small byte-level convolutional network.

The network reads windows of raw UTF-8 bytes. Filters two, three and four bytes
wide slide over a window, each filter keeps its largest response (max pooling),
and a softmax layer turns these into language probabilities. It is trained in
numpy on labelled texts. A text's probabilities are the mean over all of its
windows, weighted by their bytes, so the whole text counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import pieces, text_bytes
from martkit.sources.tables import read_table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
PAD = 32
_LETTER = regex.compile(r"\p{L}")
# First and last letter of scripts other than Latin, by code point.
SCRIPTS = {
    "Greek": (0x3B1, 0x3C9), "Cyrillic": (0x430, 0x44F), "Armenian": (0x561, 0x586), "Hebrew": (0x5D0, 0x5EA),
    "Arabic": (0x627, 0x64A), "Devanagari": (0x905, 0x939), "Bengali": (0x995, 0x9B9), "Tamil": (0xB95, 0xBB9),
    "Thai": (0xE01, 0xE2E), "Georgian": (0x10D0, 0x10F0), "Khmer": (0x1780, 0x17B3), "Hiragana": (0x3041, 0x3096),
    "Katakana": (0x30A1, 0x30FA), "Han": (0x4E00, 0x9FA5), "Hangul": (0xAC00, 0xD7A3),
}


class LanguageModel:
    """Filter weights ``conv[width][place][byte, filter]`` and the softmax layer above them."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.conv = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = draw.normal(0, 0.3, (len(self.bias), len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)

    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first two and to the following two bytes, by byte pair."""
        two, three, four = self.conv
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, FILTERS)
        none = np.zeros((256, FILTERS), np.float32)
        head = np.hstack([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])])
        tail = np.hstack([pair(none, none), pair(three[2], none), pair(four[2], four[3])])
        return head, tail

    def probabilities(self, windows: np.ndarray, step: int = 32) -> np.ndarray:
        """Language probabilities of windows given as rows of ``WINDOW`` bytes."""
        if not hasattr(self, "_tables"):
            self._tables = self._pair_tables()
        head, tail = self._tables
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), step):
            w = windows[i:i + step].astype(np.int32)
            pairs = w[:, :-1] * 256 + w[:, 1:]
            response = head.take(pairs[:, :-2], axis=0, mode="clip")
            response += tail.take(pairs[:, 2:], axis=0, mode="clip")
            pooled = np.maximum(response.max(axis=1) + self.bias, 0)
            out[i:i + step] = _softmax(pooled @ self.dense + self.offset)
        return out

    def fit(self, windows: np.ndarray, target: np.ndarray, epochs: int = 12, batch: int = 64,
            rate: float = 0.01, seed: int = 7) -> LanguageModel:
        """Train by Adam on cross-entropy; only the pooled places of a window get gradients."""
        draw = np.random.default_rng(seed)
        weights = [*self.conv, self.bias, self.dense, self.offset]
        means = [np.zeros_like(x) for x in weights]
        squares = [np.zeros_like(x) for x in weights]
        t = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                t += 1
                for x, g, m, s in zip(weights, self._gradients(windows[rows], target[rows]),
                                      means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    x -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-7)
        self.__dict__.pop("_tables", None)
        return self

    def _gradients(self, x: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        n, places = len(x), x.shape[1] - max(WIDTHS) + 1
        best, peak = [], []
        for conv in self.conv:
            response = sum(conv[k][x[:, k:k + places]] for k in range(len(conv)))
            best.append(response.argmax(axis=1))
            peak.append(response.max(axis=1))
        pooled = np.hstack(peak) + self.bias
        active = np.maximum(pooled, 0)
        error = _softmax(active @ self.dense + self.offset)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.dense.T) * (pooled > 0)
        grads = []
        for c, conv in enumerate(self.conv):
            g = np.zeros_like(conv)
            part = back[:, c * FILTERS:(c + 1) * FILTERS]
            for k in range(len(conv)):
                seen = np.take_along_axis(x, best[c] + k, axis=1)
                np.add.at(g[k], (seen, np.arange(FILTERS)[None, :]), part)
            grads.append(g)
        return [*grads, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language and probability of each text, as an array of structs."""
        best, score = [], []
        for _, piece in pieces(texts):
            windows, row, weight = _windows(piece)
            p = self.probabilities(windows) * weight[:, None]
            total = np.zeros((len(piece), len(self.languages)))
            np.add.at(total, row, p)
            size = np.bincount(row, weight, len(piece))
            total /= np.maximum(size, 1)[:, None]
            best.append(total.argmax(axis=1))
            score.append(total.max(axis=1))
        known = [bool(_LETTER.search(t.as_py() or "")) for t in texts]
        best, score = (np.concatenate(x) if x else np.empty(0) for x in (best, score))
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        score = np.clip(np.where(known, score, 0.0), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that cover every byte of every text, padded with blanks; their rows and sizes."""
    data, at = text_bytes(texts)
    size = np.diff(at)
    each = -(-size // WINDOW)
    row = np.repeat(np.arange(len(texts)), each)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = at[row] + nth * WINDOW
    weight = np.minimum(at[row + 1] - start, WINDOW)
    padded = np.append(data, np.full(WINDOW, PAD, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    short = np.flatnonzero(weight < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < weight[short, None], windows[short], PAD)
    return windows, row, weight


def train_language_model(labelled: DataFrame, per_language: int = 1500, most_languages: int = 200,
                         window_chars: int = WINDOW, reject: bool = False) -> LanguageModel:
    """Fit a model on a bounded sample of rows with columns ``text`` and ``lang``.

    About ``per_language`` texts of each language take part (of the ``most_languages``
    most frequent), each with one random window of it. Rows with a null in either
    column or without text are left out; with no row left the model knows no
    language and calls every text undetermined. Training windows also come in
    capitals and cut short, since whole texts can be like that.

    With ``reject`` the model has one more class, ``und``, for texts in none of the learned languages.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count()
              .orderBy(F.desc("count"), "lang").limit(most_languages).collect()}
    if not counts:
        return LanguageModel([UNDETERMINED])
    place = F.floor(F.rand(11) * F.greatest(F.length("text") - window_chars, F.lit(1))) + 1
    sample = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, 5)
    rows = sample.select("lang", F.substring("text", place.cast("int"), F.lit(window_chars)).alias("w")).collect()
    rows = [(r["lang"], r["w"]) for r in rows]
    if reject:
        rows += [(UNDETERMINED, w) for w in foreign_windows(sorted(w for _, w in rows), per_language)]
    languages = sorted({*counts, UNDETERMINED} if reject else counts)
    index = {k: i for i, k in enumerate(languages)}
    draw = np.random.default_rng(3)
    windows, target = [], []
    for lang, window in sorted(rows):
        short = window[: int(draw.integers(8, 80))]
        for text in (window, window.upper(), short):
            raw = text.encode()[:WINDOW]
            windows.append(np.frombuffer(raw.ljust(WINDOW, b" "), np.uint8))
            target.append(index[lang])
    return LanguageModel(languages).fit(np.array(windows), np.array(target))


def foreign_windows(learned: list[str], count: int, seed: int = 13) -> list[str]:
    """Windows in no learned language: random words in scripts that none of these uses, and learned windows
    whose characters are shuffled."""
    draw = np.random.default_rng(seed)
    seen = np.unique([ord(c) for c in "".join(learned).lower()])
    unused = [(a, b) for a, b in SCRIPTS.values() if not ((seen >= a) & (seen <= b)).any()]
    windows = []
    for n in range(count):
        if unused and n % 2:
            first, last = unused[n // 2 % len(unused)]
            letters = draw.integers(first, last + 1, WINDOW)
            letters[draw.random(WINDOW) < draw.choice([0.02, 0.15])] = ord(" ")
        else:
            letters = draw.permutation([ord(c) for c in learned[draw.integers(len(learned))]])
        windows.append("".join(map(chr, letters)))
    return windows


def identify_column(model: LanguageModel):
    """A column function from text to a struct of ``lang`` and ``score``."""
    return arrow_udf(lambda t: model.predict(t), "struct<lang:string,score:double>")


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing columns of these names.

    A text that is null or has no letter gets ``und`` and score 0. One pass, no shuffle.
    """
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, identify_column(model)(docs[text]).alias("_language"))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}) \
        .drop("_language")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept away from training: a third of all, by checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that saw none of the held-out ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
