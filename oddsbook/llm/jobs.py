"""Named text jobs of ``(spark, data_dir)`` over whole landed tables.

Each job runs one operator of this package with its production settings and
returns a row per document, page or vector with checksums where the operator's
own output is long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.llm import (alignment, decontaminate, embeddings, licenses, line_dedup, mixing, packing, secrets, simhash,
                          toxicity, wavelet)
from oddsbook.session import staging_path
from oddsbook.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentence-piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and toxic spans, from a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark")).drop("doc_hash")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many lines it had and keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("text").alias("original"))
    lines = F.size(F.split("original", "\n"))
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "text", lines.alias("n_lines"), F.size(F.split("text", "\n")).alias("n_kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is a near-duplicate of."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the wavelet shard files, read back from them."""
    path = staging_path(spark, "token-shards")
    wavelet.write_shards(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return wavelet.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document and its place in the packed training sequences."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each strong kind, a checksum of those, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *[secrets.count_kind(F.col("strong"), kind).alias(f"n_{kind}") for kind in secrets.STRONG_KINDS],
        F.sha2(secrets.written(F.col("strong")), 256).alias("base_sha256"),
        secrets.written(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates, its group, and whether it stays as the group's first."""
    found = embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by context mixing, learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = mixing.score(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence labels, and where the short phrases among its notices stand."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("notices", lambda n: n["template"] < licenses.PHRASES)
    starts = F.transform("phrases", lambda n: n["start"].cast("long"))
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), licenses.labels(F.col("phrases")).alias("base_labels"),
        licenses.labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers laid over each other: groups, links and how common those are."""
    return alignment.align(read_table(spark, data_dir, "documents"), tokenizer_file(), piece_file())
