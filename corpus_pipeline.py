"""From raw documents to token ids for training, as stages that each write a table.

Every stage takes the session, the documents its predecessor kept, and the folder
of input tables, and returns a DataFrame. All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, decontamination, language, near_duplicates, pii
from martkit.session import new_work_dir
from martkit.sources.tables import read_table

# Documents are dropped as foreign from this probability on. Texts that do not fill one window of the network
# tell less, so they need more.
SURELY_FOREIGN = 0.95
SURELY_FOREIGN_IF_SHORT = 0.99999


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in, and those that are null or have no letter."""
    model = language.train_language_model(docs.where(~language.held_out(F.col("doc_id"))), reject=True)
    found = language.identify_column(model)(F.col("text"))
    short = F.octet_length("text") < language.WINDOW
    unsure = (found["score"] > 0) & (found["score"] < F.when(short, SURELY_FOREIGN_IF_SHORT).otherwise(SURELY_FOREIGN))
    return docs.where((found["lang"] != language.UNDETERMINED) | unsure)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.one_per_class(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew where ``n_chars`` has their number."""
    clean = docs.withColumn("text", pii.redact_column(pii.fit_span_classifier(docs))(F.col("text")))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text; columns ``token_ids`` and ``n_tokens`` are replaced."""
    encode = bpe.encode_column(spark, bpe.read_vocabulary())
    return docs.withColumn("token_ids", encode(F.col("text"))).withColumn("n_tokens", F.size("token_ids")).drop("text")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", no_benchmark_items),
    ("personal data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
