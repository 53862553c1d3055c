"""A corpus made ready for training: five stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, folder)``. All but the last return the columns of
``docs``; the last returns token ids. :func:`run` writes each stage's result and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import decontaminate, language, near_duplicates, pieces, secrets
from wayfarer.llm.tables import only, staged, unused
from wayfarer.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters or like none of them go."""
    rows = docs.select(F.struct("*").alias("row"))
    found = language.identify_languages(rows, language.fit_languages(docs), text="row.text", key="row")
    return found.filter("not rejected").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows with the same ``doc_id`` and text one stays."""
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return only(docs, near_duplicates.near_duplicates(docs).filter("kept"))
    # Ids that are missing or shared by several texts cannot tell which rows to keep.
    known = docs.filter("doc_id is not null").dropDuplicates(["doc_id", "text"])
    rows = staged(known.unionByName(docs.filter("doc_id is null")).select(
        F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")), "numbered-documents")
    kept = near_duplicates.near_duplicates(rows.select("id", "row.text"), key="id").filter("kept")
    return only(rows, kept, "id").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"), decontaminate.fit_space(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark; ``n_chars`` follows the text."""
    spans = unused("secrets", docs)
    found = secrets.find_secrets(docs, into=spans)
    text = found.withColumn("text", secrets.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        text = text.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return text.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with the model in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("token-ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
