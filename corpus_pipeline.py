"""Cleans a document table for training and packs it: five stages, each written before the next reads it.

``run`` works on ``documents`` of a data folder; ``STAGES`` names the steps in
order. Every stage but the last returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsbook.llm import decontaminate, line_dedup, packing, simhash, toxicity
from oddsbook.llm.jobs import tokenizer_file
from oddsbook.session import stage
from oddsbook.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under a half, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those with nothing else go."""
    had_text = docs.withColumn("_had_text", F.coalesce(F.length(F.trim("text")) > 0, F.lit(False)))
    left = line_dedup.drop_repeated_lines(had_text)
    return (left.where(~F.col("_had_text") | (F.length(F.trim("text")) > 0)).drop("_had_text")
            .withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
