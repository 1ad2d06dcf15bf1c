"""Finding licence texts and notices by templates with optional and replaceable regions.

Templates use the common markup for licence texts: words between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and ``<<var;N>>``
stands for up to N words of any kind. All other words are mandatory. A template
compiles into an automaton over word hashes; a text is accepted where the
automaton reaches its end, that is where all mandatory words stand in order with
nothing else between them. Letter case and punctuation don't count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from martkit.llm.words import phrase_hashes, pieces, split_words
from martkit.sources.tables import read_table

# Short statements that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided "
       "that the following conditions are met <<beginOptional>>1<<endOptional>> redistributions of source code "
       "must retain the above copyright notice this list of conditions and the following disclaimer "
       "<<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above copyright "
       "notice this list of conditions and the following disclaimer in the documentation and or other materials "
       "provided with the distribution {endorsement}this software is provided by <<var;12>> as is and any express or implied "
       "warranties including but not limited to the implied warranties of merchantability and fitness for a "
       "particular purpose are disclaimed in no event shall <<var;12>> be liable for any direct indirect incidental "
       "special exemplary or consequential damages including but not limited to procurement of substitute goods or "
       "services loss of use data or profits or business interruption however caused and on any theory of liability "
       "whether in contract strict liability or tort including negligence or otherwise arising in any way out of "
       "the use of this software even if advised of the possibility of such damage")

# Creative Commons licences by the words that name them, and what may stand between these and "license".
CREATIVE_COMMONS = {
    "cc-by": ["attribution"],
    "cc-by-sa": ["attribution sharealike", "attribution share alike"],
    "cc-by-nd": ["attribution noderivatives", "attribution noderivs", "attribution no derivative works"],
    "cc-by-nc": ["attribution noncommercial"],
    "cc-by-nc-sa": ["attribution noncommercial sharealike", "attribution noncommercial share alike"],
    "cc-by-nc-nd": ["attribution noncommercial noderivatives", "attribution noncommercial noderivs",
                    "attribution noncommercial no derivative works"],
}
CC_VERSIONS = ["1 0", "2 0", "2 1", "2 5", "3 0", "4 0", "generic", "international", "unported", "igo", "public"]

# Wording of licence texts and notices, by label.
TEMPLATES = {
    "mit": [
        "under the <<beginOptional>>terms of the<<endOptional>> mit license",
        *("permission is hereby granted free of charge to any person obtaining a copy of this software and "
          "associated documentation files the software to deal in the software without restriction including "
          "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
          "copies of the software and to permit persons to whom the software is furnished to do so subject to "
          "the following conditions the above copyright notice and this permission notice "
          "<<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or "
          "substantial portions of the software the software is provided as is without warranty of any kind express "
          "or implied including but not limited to the warranties of merchantability fitness for a particular purpose "
          f"and {word} in no event shall <<var;12>> be liable for any claim damages or other liability whether in an "
          "action of contract tort or otherwise arising from out of or in connection with the software or the use or "
          "other dealings in the software"
          for word in ("noninfringement", "non infringement")),
    ],
    "apache-2": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> apache license version 2",
        "licensed under the apache license 2",
    ],
    "gpl-3": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu general public license "
        "<<beginOptional>>gpl<<endOptional>> version 3",
        "under the terms of the gnu general public license as published by the free software foundation "
        "either version 3 of the license",
        "gnu general public license version 3 29 june 2007",
    ],
    "gpl-2": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> gnu general public license "
        "<<beginOptional>>gpl<<endOptional>> version 2",
        "under the terms of the gnu general public license as published by the free software foundation "
        "either version 2 of the license",
        "gnu general public license version 2 june 1991",
    ],
    "bsd-3": [BSD.format(endorsement="<<beginOptional>>3<<endOptional>> neither the name of <<var;12>> nor the names of its "
                         "contributors may be used to endorse or promote products derived from this software without "
                         "specific prior written permission ")],
    "bsd-2": [BSD.format(endorsement="")],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0", "mozilla public license version 2 0"],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided as is and <<var;12>> disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness in no event shall <<var;12>> be liable for "
        "any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use "
        "data or profits whether in an action of contract negligence or other tortious action arising out of or in "
        "connection with the use or performance of this software",
    ],
}
for _label, _names in CREATIVE_COMMONS.items():
    TEMPLATES[_label] = [
        f"licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> creative commons {name} "
        + " ".join(f"<<beginOptional>>{v}<<endOptional>>" for v in CC_VERSIONS) + " license" for name in _names]
TEMPLATES["cc-by-nc"].append("licensed under cc by nc")
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;(\d+))>>")


class Automaton:
    """Word automaton of one template.

    State ``s`` moves to ``s + 1`` on the word ``need[s]``, or on any word where that is
    None; ``free[s]`` are states reached from ``s`` without reading a word.
    ``mandatory[s]`` counts the mandatory words before ``s``.
    """

    def __init__(self, template: str):
        self.need: list[int | None] = []
        self.free: dict[int, set[int]] = {}
        self.mandatory = [0]
        opened: list[int] = []
        at = 0
        for mark in [*MARKUP.finditer(template), None]:
            for h in phrase_hashes(template[at:mark.start() if mark else None]).tolist():
                self._add(h, not opened)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(len(self.need))
            elif mark[1] == "endOptional":
                self.free.setdefault(opened.pop(), set()).add(len(self.need))
            else:
                for _ in range(end := int(mark[2])):
                    self._add(None, False)
                for s in range(len(self.need) - end, len(self.need)):
                    self.free.setdefault(s, set()).add(len(self.need))
        if opened or self.mandatory[-1] == 0:
            raise ValueError("a template needs mandatory words and closed optional regions")
        self.end = len(self.need)
        self.starts = {self.need[s] for s in self._reach({0}) if s < self.end}
        if None in self.starts:
            raise ValueError("a template can't begin with a replaceable region")

    def _add(self, word: int | None, mandatory: bool) -> None:
        self.need.append(word)
        self.mandatory.append(self.mandatory[-1] + mandatory)

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free.get(todo.pop(), ()):
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def run(self, words: list[int]) -> float:
        """Share of the mandatory words met when reading from the first word; 1 if accepted."""
        states, best = self._reach({0}), 0
        for word in words:
            if self.end in states:
                break
            moved = {s + 1 for s in states if s < self.end and self.need[s] in (word, None)}
            if not moved:
                break
            best = max(best, *(self.mandatory[s] for s in moved))
            states = self._reach(moved)
        return 1.0 if self.end in states else min(0.99, best / self.mandatory[-1])


class LicenseScanner:
    """Phrases and template automata, ready to scan text columns."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES):
        self.phrases = [(phrase_hashes(p), label) for p, label in phrases.items()]
        self.automata = [(Automaton(t), label) for label, texts in templates.items() for t in texts]
        # Where a scan may begin: word pairs that can open a template.
        self.openings = np.unique(np.concatenate([self._opening(a) for a, _ in self.automata]))

    @staticmethod
    def _opening(a: Automaton) -> np.ndarray:
        """Sums of the first two words of every way into the automaton."""
        pairs = []
        for s in a._reach({0}):
            if s < a.end:
                following = {a.need[n] for n in a._reach({s + 1}) if n < a.end}
                if None in following or a.end in a._reach({s + 1}):
                    raise ValueError("a template must begin with two words")
                pairs += [(a.need[s] * 3 + f) & (2 ** 64 - 1) for f in following]
        return np.array(pairs, np.uint64)

    def scan(self, texts: pa.Array) -> list[dict]:
        """One result per text; see ``license_scan``."""
        out: list[dict] = []
        for _, piece in pieces(texts):
            words = split_words(piece)
            h, bounds = words.hashes, words.bounds
            n = len(piece)
            places = [[] for _ in range(n)]
            base = [set() for _ in range(n)]
            more = [set() for _ in range(n)]
            score = [0.0] * n
            for phrase, label in self.phrases:
                at = np.flatnonzero(h[:len(h) - len(phrase) + 1] == phrase[0]) if len(h) >= len(phrase) else []
                for i in at:
                    r = int(np.searchsorted(bounds, i, "right")) - 1
                    if i + len(phrase) <= bounds[r + 1] and (h[i:i + len(phrase)] == phrase).all():
                        places[r].append(int(i - bounds[r]))
                        base[r].add(label)
                        score[r] = 1.0
            sums = h[:-1] * np.uint64(3) + h[1:]
            near = np.minimum(np.searchsorted(self.openings, sums), len(self.openings) - 1)
            for i in np.flatnonzero(self.openings[near] == sums):
                r = int(np.searchsorted(bounds, i, "right")) - 1
                for automaton, label in self.automata:
                    if int(h[i]) in automaton.starts:
                        share = automaton.run(h[i:min(bounds[r + 1], i + automaton.end)].tolist())
                        score[r] = max(score[r], share)
                        if share == 1:
                            more[r].add(label)
            for r in range(n):
                out.append({
                    "n_words": int(bounds[r + 1] - bounds[r]), "n_base": len(places[r]),
                    "first_word": min(places[r], default=None), "last_word": max(places[r], default=None),
                    "base_labels": ",".join(sorted(base[r])), "labels": ",".join(sorted(base[r] | more[r])),
                    "score": score[r]})
        return out


RESULT = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])


def license_scan(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Licences stated in each document's whole text.

    Per row: ``doc_id``; ``n_words``; ``n_base``, the places where a phrase's words stand
    together; ``first_word`` and ``last_word``, the smallest and largest word number such a
    place starts at, else null; ``base_labels`` of the phrases found; ``labels``, these and
    the labels of accepted templates, both sorted and joined by commas; ``score``, 1 where
    a phrase or template matches, else the largest share of a template's mandatory words
    found in a row. Null texts count as empty; repeated rows stay repeated. No shuffle.
    """
    scanner = scanner or LicenseScanner()
    scan = arrow_udf(lambda t: pa.array(scanner.scan(t), RESULT),
                     "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
                     "base_labels:string,labels:string,score:double>")
    return docs.select("doc_id", scan(F.col("text")).alias("_r")).select("doc_id", "_r.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return license_scan(read_table(spark, sf_dir, "documents"))
