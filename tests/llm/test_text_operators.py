"""Language, tokens, licences and personal data, on small texts made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm import bpe, language, licenses, pii
from martkit.llm.words import phrase_hashes
from martkit.sources.tables import read_table

# Extra columns whose names clash with results.
ODD = "doc_id bigint, text string, n_tokens string, score string, labels string, found string, lang_pred int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [None, "", "!!! 12", "Hello hello", "Hello hello", "x" * 50_000, "a " * 30_000]
    return spark.createDataFrame([(i, t, "z", "z", "z", "z", 1) for i, t in enumerate(texts)]
                                 + [(None, "no id", None, None, None, None, None)], ODD)


# -- language ---------------------------------------------------------------------------------

def test_language_is_learned_and_held_out_texts_are_recognised(spark, sf01):
    found = language.document_languages(spark, sf01)
    known = read_table(spark, sf01, "documents").select("doc_id", "lang")
    rows = found.join(known, "doc_id").collect()
    assert len(rows) == known.count()
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {r["doc_id"] for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1}
    assert sum(r["lang"] == r["lang_pred"] for r in held) / len(held) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_of_odd_rows(odd_docs, spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"),
                                      ("x", None)], "text string, lang string")
    model = language.train_language_model(labelled)
    got = {r["doc_id"]: r for r in language.with_language(odd_docs, model).collect()}
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and got[0]["score"] == 0
    assert got[3]["lang_pred"] == got[4]["lang_pred"] in ("en", "de")
    nobody = language.train_language_model(labelled.where("false"))
    assert {r["lang_pred"] for r in language.with_language(odd_docs, nobody).collect()} == {"und"}


# -- tokens -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def codecs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.BytePairCodec(bpe.read_vocabulary()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'sthe"))), max_size=4))
def test_token_ids_match_the_tokenizers_library(codecs, texts):
    own, library = codecs
    ids = own.encode(texts)
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [own.decode(i) for i in ids] == texts


def test_special_tokens_and_words_without_blanks(codecs):
    own, library = codecs
    texts = ["a<|endoftext|><|endoftext|> b", "ab" * 3000, "日本語" * 200]
    assert own.encode(texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_digests_of_odd_rows(odd_docs):
    rows = bpe.token_digests(odd_docs, bpe.read_vocabulary()).collect()
    assert len(rows) == 8
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r)[1:] for r in rows[:2]] == [(0, empty, empty)] * 2
    assert rows[3][1:] == rows[4][1:] and rows[5]["decoded_sha256"] == hashlib.sha256(b"x" * 50_000).hexdigest()


# -- licences ---------------------------------------------------------------------------------

def test_license_phrases_and_templates(spark):
    texts = {
        1: "Under the MIT license. And under the MIT-License!", 2: "licensed under the GNU General Public License, Version 3.",
        3: "under the new mit license", 4: None, 5: "", 6: "Licensed under CC BY-NC 4.0.", 7: "cc by", 8: "under",
        9: "Licensed under the terms of the GNU General Public License (GPL) version 2"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in licenses.license_scan(docs).collect()}
    assert got[1][1:7] == (9, 2, 0, 5, "mit", "mit")
    assert (got[2]["base_labels"], got[2]["labels"], got[2]["score"]) == ("", "gpl-3", 1.0)
    assert got[3]["labels"] == "" and 0 < got[3]["score"] < 1
    assert got[4][1:] == got[5][1:] == (0, 0, None, None, "", "", 0.0)
    assert got[6]["base_labels"] == "cc-by-nc" and got[7]["labels"] == got[8]["labels"] == ""
    assert got[9]["labels"] == "gpl-2"


def test_creative_commons_variants_have_labels_of_their_own():
    names = {"Attribution 3.0 Unported": "cc-by", "Attribution": "cc-by", "Attribution-NonCommercial 4.0 International": "cc-by-nc",
             "Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa", "Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc-nd",
             "Attribution-ShareAlike 2.5 Generic": "cc-by-sa", "Attribution-NoDerivs 3.0 Unported": "cc-by-nd", "Attribution-Whatever": ""}
    found = licenses.LicenseScanner().scan(pa.array([f"Licensed under a Creative Commons {n} License." for n in names]))
    assert [f["labels"] for f in found] == list(names.values())


def test_replaceable_region_takes_up_to_its_number_of_words():
    a = licenses.Automaton("made by <<var;2>> for all")
    share = lambda t: a.run(phrase_hashes(t).tolist())
    assert share("made by for all") == share("made by x for all") == share("made by x y for all") == 1
    assert share("made by x y z for all") < 1 and share("made for all") < 1


def test_notices_of_the_noncommercial_license():
    notice = "Licensed under a Creative Commons Attribution-NonCommercial {}License."
    texts = [notice.format(v) for v in ("4.0 International ", "4.0 International Public ", "4.0 ", "3.0 ", "")]
    found = licenses.LicenseScanner().scan(pa.array([*texts, notice.format("4.0 International No Such Thing ")]))
    assert [r["labels"] for r in found] == ["cc-by-nc"] * 5 + [""]


# The last sentences of licence texts.
ENDINGS = {
    "mit": """EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
        AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-3": """without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
        "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
        CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
        BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
        NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
        SUCH DAMAGE."""}
BODIES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, """,
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. """,
    "bsd-3": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software """}


@pytest.mark.parametrize("label", sorted(BODIES))
def test_license_texts_count_with_their_whole_wording_only(label):
    whole = BODIES[label] + ENDINGS[label]
    # Deliberately altered copies: another last word, and no end.
    texts = [whole, whole.rstrip(".").rpartition(" ")[0] + " moon.", BODIES[label]]
    found = licenses.LicenseScanner().scan(pa.array(texts))
    assert [r["labels"] for r in found] == [label, "", ""]
    assert found[0]["score"] == 1 and all(0 < r["score"] < 1 for r in found[1:])


def test_license_scan_of_odd_rows(odd_docs):
    assert [r["n_words"] for r in licenses.license_scan(odd_docs).collect()] == [0, 0, 1, 2, 2, 1, 30_000, 2]


# -- personal data ----------------------------------------------------------------------------

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_matches(text):
    """The fixed patterns applied as they are written."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("a@@..1234+5- ()440%é²\n"), max_size=50))
def test_fixed_patterns_match_plain_regular_expressions(text):
    found = pii.find_spans(text, np.ones(pii.PATTERNS))
    assert [(s.kind, s.start, s.end) for s in found if s.base] == list(plain_matches(text))


def test_personal_data_and_redaction(spark):
    # All of this personal data is made up for the test.
    text = 'Mail é to a.b@mail1.example.com, +1 (555) 010-9999, 4111 1111 1111 1111, 10.0.0.300, 10.0.0.30; ' \
           'token = "0123456789abcdef0123456789abcdef01234567"'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "clean text of 2024")], "doc_id bigint, text string")
    got = {r["doc_id"]: [text[s.start:s.end] for s in r["found"]] for r in pii.personal_data(docs).collect()}
    assert got[1] == ["a.b@mail1.example.com", "10.0.0.30", "4111 1111 1111 1111", "+1 (555) 010-9999",
                      "0123456789abcdef0123456789abcdef01234567"]
    assert got[2] == got[3] == []
    clean = pii.redact(text, pii.find_spans(text, np.ones(pii.PATTERNS)))
    assert clean == 'Mail é to [EMAIL], [PHONE], [CARD], 10.0.0.300, [IP]; token = "[SECRET]"'


def test_votes_tell_good_labelers_from_bad_ones():
    draw = np.random.default_rng(1)
    truth = draw.random(4000) < 0.5
    right = draw.random((4000, pii.LABELERS)) < np.array([0.95, 0.9, 0.8, 0.6])
    votes = np.where(right == truth[:, None], pii.YES, pii.NO)
    found, accuracy = pii.estimate_labels(votes, np.ones(4000))
    assert ((found > 0.5) == truth).mean() > 0.93
    assert accuracy[0] > accuracy[2] > accuracy[3]


def test_personal_data_of_odd_rows(odd_docs):
    assert [r["found"] for r in pii.personal_data(odd_docs).collect()] == [[]] * 8
    assert pii.personal_data(odd_docs.where("false")).collect() == []
