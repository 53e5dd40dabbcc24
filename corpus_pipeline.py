"""Prepare a text corpus for training: five stages from raw documents to token files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm import benchmark_leaks, quality, simhash, source_mixing, token_files
from ticketlake.llm.tables import read, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.train(docs, read(spark, sf_dir, "labels")))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are close."""
    return simhash.one_of_each(docs, shingle_words=4, max_bits=4)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from the sources in proportion to their weights, some repeatedly."""
    return source_mixing.mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and tell where each document lies in them."""
    return token_files.tokens_of(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", no_near_duplicates),
    ("benchmark decontamination", no_benchmark_leaks),
    ("source mixing", mixed_sources),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
