"""Enrichment state: what earlier runs saved, per provider.

State is one long table for every provider, ``(provider, key, captured_ms,
record)``, where ``record`` is the saved row as JSON text. Keeping every
provider's rows in one schema lets runs append without rewriting: a run adds
new files next to the old ones and never touches the table it reads. Money
stays text in state; jobs convert it on read.

A ``StateStore`` combines a base table (for example the state landed from
earlier systems) with an append-only folder of this library's runs. Appended
rows carry their run id and batch number, and batches that had nothing to save
are logged in ``<folder>/batches``, so a stopped run can tell which of its
batches are already saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.sinks import read_or_empty

STATE_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("captured_ms", T.LongType()),
    T.StructField("record", T.StringType()),
])

RUN_STATE_SCHEMA = T.StructType(STATE_SCHEMA.fields + [
    T.StructField("run_id", T.StringType()),
    T.StructField("batch", T.IntegerType()),
])

OUTCOMES_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("keys", T.LongType()),
])

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch", T.IntegerType()),
])


def load_state(saved_state: DataFrame, provider: str) -> DataFrame:
    """A provider's saved rows, exact repeats once, ``captured`` restored from epoch ms.

    A provider without rows gives an empty table with the same columns.
    """
    return (saved_state.where(F.col("provider") == provider).distinct()
            .select("provider", "key", F.timestamp_millis("captured_ms").alias("captured"), "record"))


class StateStore:
    """Base state plus an append-only folder of run batches."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, folder: str):
        self.spark = spark
        self.base = base.select(*STATE_SCHEMA.fieldNames()) if base is not None else \
            spark.createDataFrame([], STATE_SCHEMA)
        self.folder = folder.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.folder}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.folder}/batches"

    @property
    def outcomes_path(self) -> str:
        return f"{self.folder}/outcomes"

    def appended(self) -> DataFrame:
        """Rows appended by runs, with their run id and batch."""
        return read_or_empty(self.spark, self.rows_path, RUN_STATE_SCHEMA)

    def read(self, provider: str | None = None) -> DataFrame:
        """Every state row (base and appended) in the state layout."""
        rows = self.base.unionByName(self.appended().select(*STATE_SCHEMA.fieldNames()))
        return rows if provider is None else rows.where(F.col("provider") == provider)

    def held_keys(self, provider: str) -> DataFrame:
        """Distinct non-NULL keys the provider's state holds."""
        return (self.read(provider).where(F.col("key").isNotNull())
                .select("provider", "key").distinct())

    def saved_batches(self, provider: str, run_id: str) -> set[int]:
        """Batches of run ``run_id`` already saved (a handful of numbers per run).

        An append commits all of its files or none, so a batch whose rows are
        present is saved even if the job stopped before logging it.
        """
        mine = (F.col("provider") == provider) & (F.col("run_id") == run_id)
        logged = read_or_empty(self.spark, self.log_path, BATCH_LOG_SCHEMA).where(mine)
        written = self.appended().where(mine)
        found = logged.select("batch").unionByName(written.select("batch")).distinct().collect()
        return {r.batch for r in found}

    def save_outcomes(self, outcomes: DataFrame, provider: str, run_id: str) -> None:
        """Save how many keys of a run ended in each ``outcome``; a restarted run counts once."""
        mine = (F.col("provider") == provider) & (F.col("run_id") == run_id)
        if self.outcomes().where(mine).isEmpty():
            counts = outcomes.groupBy("outcome").agg(F.count("*").alias("keys"))
            counts.select(F.lit(provider).alias("provider"), F.lit(run_id).alias("run_id"), "outcome", "keys") \
                .coalesce(1).write.mode("append").parquet(self.outcomes_path)

    def outcomes(self) -> DataFrame:
        """Keys per run and outcome: ``ok``, ``error`` (not a 200) or ``missing`` (nothing landed)."""
        return read_or_empty(self.spark, self.outcomes_path, OUTCOMES_SCHEMA)

    def append_batch(self, rows: DataFrame, provider: str, run_id: str, batch: int,
                     empty: bool = False) -> None:
        """Append one batch of state rows as one file; an empty batch is only logged.

        A batch with rows is recorded by the rows themselves (they carry the run
        id and batch number); the log keeps the batches that had nothing to save.
        """
        if empty:
            log = self.spark.createDataFrame([(provider, run_id, batch)], BATCH_LOG_SCHEMA)
            log.write.mode("append").parquet(self.log_path)
            return
        staged = rows.select(*STATE_SCHEMA.fieldNames()).withColumn("run_id", F.lit(run_id)) \
            .withColumn("batch", F.lit(batch).cast("int"))
        staged.coalesce(1).write.mode("append").parquet(self.rows_path)
