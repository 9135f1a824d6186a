"""From raw documents to the shards of a training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
applies them in order to the folder's ``documents``; every stage's result is
saved in the shared work folder and read again, so a lost executor or a stopped
run never repeats an earlier stage. All stages but the last return the columns
of ``documents``.

Nulls, empty texts, repeated rows and empty tables have the results that each
operator's module defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, mixing, sharding, simhash, toxicity
from marquee.session import work_dir
from marquee.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that resemble those labelled toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, Tables(spark, folder).labels))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies: SimHash over 3 words, at most 2 bits apart."""
    return simhash.drop_near_duplicates(docs, words=3, budget=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, exact or edited."""
    return decontaminate.drop_leaked(docs, Tables(spark, folder).benchmark)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or skip documents so that the sources reach their target weights."""
    return mixing.draw_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard, of eight, and its slot there."""
    return sharding.shard_rows(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents."""
    docs, out = Tables(spark, folder).documents, work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
