"""One ready-to-run function per corpus job: each takes a session and the
folder of the input tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasflow.llm import decontaminate, html_text, language, near_duplicates, packing, private_data, quality, repeats, secrets
from gasflow.tables import read_table


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: their number by known form, a digest
    of the known ones, and all spans."""
    found = secrets.scan(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans", "n_random"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. Profiles are learned from four fifths
    of the labelled documents; the rest (``held_out``) measures accuracy."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    predicted = language.identify(documents, language.learn_profiles(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules on every document."""
    return quality.measure(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed
    sequences, with a checksum of its token ids."""
    pieces = packing.tokenize(read_table(spark, folder, "documents"))
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the covered share."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and the one kept of each."""
    return near_duplicates.group(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document because an earlier one has it, and
    a digest of what stays."""
    rest = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: its number by known form, a
    digest of the known ones, and all spans."""
    found = private_data.scan(read_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in private_data.KNOWN]
    return found.select("doc_id", *counts, F.sha2("known_spans", 256).alias("base_sha256"), "spans", "n_added")
