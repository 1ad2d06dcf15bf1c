"""What the stages from raw documents to token ids keep, drop and change; foreign and private texts are made up."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import bpe
from martkit.sources.tables import read_table

FOREIGN = [
    "Вчера вечером мы долго гуляли по набережной и говорили о том, как изменился город за последние годы.",
    "Το πρωί πήγαμε στην αγορά για να αγοράσουμε φρούτα και λαχανικά για όλη την εβδομάδα.",
    "昨天晚上我们沿着河边散步，谈论这座城市近年来的变化，也说起了小时候的朋友。",
    "هذا الصباح ذهبنا إلى السوق لشراء الخضار والفواكه ثم عدنا إلى البيت",
]


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return read_table(spark, sf01, "documents")


def test_only_documents_in_known_languages_stay(spark, docs, sf01):
    one = docs.where("text IS NOT NULL AND lang IS NOT NULL").limit(1)
    texts = F.explode(F.array(*map(F.lit, FOREIGN)))
    foreign = one.withColumns({"text": texts, "lang": F.lit(None).cast("string")}) \
        .withColumn("doc_id", -F.abs(F.xxhash64("text")))
    kept = corpus_pipeline.known_language(spark, docs.union(foreign.select(*docs.columns)), sf01)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids == {r["doc_id"] for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_personal_data_is_replaced_and_characters_are_counted_anew(spark, docs, sf01):
    few = docs.limit(40).withColumn("text", F.concat(F.lit("Write to jo.doe@example.org today. "), F.coalesce("text", F.lit(""))))
    clean = corpus_pipeline.no_personal_data(spark, few, sf01)
    assert clean.columns == docs.columns
    assert clean.where("text LIKE '%jo.doe@example.org%' OR n_chars <> length(text)").count() == 0
    assert "n_chars" not in corpus_pipeline.no_personal_data(spark, few.drop("n_chars"), sf01).columns


def test_token_ids_decode_to_the_text(spark, docs, sf01):
    few = docs.orderBy("doc_id").limit(40)
    ids = {r["doc_id"]: r for r in corpus_pipeline.token_ids(spark, few, sf01).collect()}
    codec = bpe.BytePairCodec(bpe.read_vocabulary())
    for r in few.collect():
        assert codec.decode(list(ids[r["doc_id"]]["token_ids"])) == (r["text"] or "")
        assert ids[r["doc_id"]]["n_tokens"] == len(ids[r["doc_id"]]["token_ids"])
