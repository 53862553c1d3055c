"""Reports over a folder of corpus tables, one per text operator."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import (
    alignment, byte_pairs, decontaminate, fingerprints, language, licenses, near_duplicates, pages, pieces,
    secrets, token_files, toxicity)
from wayfarer.llm.tables import held_out
from wayfarer.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, read back from the files.

    ``TOKENIZER_DIR`` names the folder of tokenizer definitions; id 2 ends each document.
    """
    written = token_files.write_token_files(
        read_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)
    return written.documents()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return pieces.encode_pieces(
        read_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy and the next document's.

    The edited copy ends in the beginning of the next document instead of its own last
    quarter, which shows how far likeness falls with an edit and between unrelated texts.
    """
    def compare(text: str, after: str) -> tuple:
        moved = len(text) // 4
        edited = text[:len(text) - moved] + after[:moved]
        own, changed, other = map(fingerprints.fingerprint, (text, edited, after))
        return (len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                fingerprints.likeness(own, changed), fingerprints.likeness(own, other))

    return fingerprints.in_order_with_next(
        read_table(spark, folder, "documents"), compare,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts and a digest for the basic rules, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secrets.BASE_RULES]

    def of(*wanted: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(secrets.printed(of(*kinds)), 256).alias("base_sha256"), secrets.printed(F.col("secrets")).alias("spans"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, on runs of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it is there."""
    docs = read_table(spark, folder, "documents")
    return decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark"), decontaminate.fit_space(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and the like."""
    return pages.extract_pages(read_table(spark, folder, "pages"), keep=("url",))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to.

    ``TOKENIZER_DIR`` names the folder of tokenizer definitions.
    """
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    coded = byte_pairs.decode_texts(byte_pairs.encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-pair and SentencePiece ids of every document line up.

    Shows which documents two models read alike, and how usual their pairs of ids are in the
    corpus. ``TOKENIZER_DIR`` names the folder of tokenizer definitions.
    """
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(read_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json",
                                    f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
