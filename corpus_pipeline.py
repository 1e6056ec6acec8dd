"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import mixing, packing, quality, repeats, simhash
from marquee.operators.steps import written


def keep_good_documents(spark: SparkSession, docs: DataFrame,
                        sf_dir: str) -> DataFrame:
    """Drop the documents that base rules or learned rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame,
                            sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame,
                          sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold; ``n_chars`` follows."""
    return repeats.shortened_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.byte_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
