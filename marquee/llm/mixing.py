"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. All its documents are expected to
appear ``target / source size`` times; the running sum of these expectations,
shifted by one random offset for the source, crosses whole numbers, and a
document is taken once for each crossing inside its own stretch. Documents run
in order of size, so every stretch of sizes is taken in proportion.

In a small source one large document can still miss the target by far. So a
source draws ``OFFSETS`` evenly spaced offsets with one random start, and uses the
one whose words come nearest the target. As the offset grows, each crossing moves to the
next smaller document, so the words taken change in small steps around the target.

Defined results: documents without words weigh nothing but are sampled like
others; rows without a source form a source of their own; repeated rows each
count; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import WORD, named, rank_within, row_struct, unpacked
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables

ROWS_PER_BUCKET = 100_000
OFFSETS = 1024
WEIGHTS = (5.0, 2.0, 1.0)


def targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the others share the excess."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if i in full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def nearest_offsets(ranked: DataFrame, aims: list[float], starts: list[float]) -> list[float]:
    """Each source's offset, of ``OFFSETS``, that takes the words nearest its target.

    ``ranked`` has each document's ``size`` and ``rank``, and the ``number``,
    ``rate`` and ``start`` of its source. A document's crossings change at two
    offsets only, so all offsets are tried by summing the sizes that come and go at each.
    """
    low, high = F.col("rank") * F.col("rate"), (F.col("rank") + 1) * F.col("rate")
    # The first offset with which a running sum passes its next whole number.
    step = lambda x: F.ceil((1 - x + F.floor(x)) * OFFSETS - F.col("start")).cast("int")
    change = lambda at, n: F.struct(at.alias("step"), n.alias("words"))
    changes = F.array(change(F.lit(0), (F.floor(high) - F.floor(low)) * F.col("size")),
                      change(step(high), F.col("size")), change(step(low), -F.col("size")))
    words = [[0] * (OFFSETS + 1) for _ in aims]
    for r in ranked.select("number", F.explode(changes).alias("c")).groupBy("number", "c.step").agg(F.sum("c.words").alias("n")).collect():
        words[r["number"]][r["step"]] = r["n"]
    out = []
    for mine, aim, start in zip(words, aims, starts):
        taken = list(accumulate(mine[:OFFSETS]))
        out.append((min(range(OFFSETS), key=lambda i: abs(taken[i] - aim)) + start) / OFFSETS)
    return out


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
                source: str = "source", text: str = "text", key: str = "doc_id", size: str | None = None,
                seed: str = "mix", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``copies``, how often the mix takes the row, with its ``size``, its ``source_size`` and ``target``.

    ``weights`` repeat over the sources in order of their names. The sources of a
    mix are named by its recipe, so a table with a row for each fits the driver.
    ``size`` names a column that already holds the number of words.
    """
    spark, added = docs.sparkSession, ["size", "source_size", "target", "copies"]
    words = F.regexp_count(named(text), F.lit(WORD)) if size is None else named(size)
    sized = docs.select(row_struct(docs, added).alias("row"), F.coalesce(F.concat(F.lit("="), named(source)), F.lit("")).alias("group"),
                        F.xxhash64(named(key), named(text)).alias("mark"), F.coalesce(words, F.lit(0)).cast("long").alias("size"))
    # Sizes are counted once for all that the plan needs; a row takes a few bytes.
    narrow = save_table(sized.select("group", "mark", "size"), work_dir(spark, "mix-sizes"))
    spread = max(1, math.ceil(narrow.count() / rows_per_bucket))
    sums = narrow.groupBy("group").agg(F.sum("size").alias("size")).collect()
    sums.sort(key=lambda r: (not r["group"], r["group"]))
    sizes = [r["size"] for r in sums]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sums))], share * sum(sizes), most)
    starts = [int.from_bytes(hashlib.sha256(f"{seed}/{r['group']}".encode()).digest()[:6], "big") / 2.0 ** 48 for r in sums]
    table = [(r["group"], i, n, aim, aim / n if n else share, start) for i, (r, n, aim, start) in enumerate(zip(sums, sizes, aims, starts))]
    schema = "name string, number int, source_size long, target double, rate double, start double"

    def ranked(df: DataFrame, plan: list[tuple]) -> DataFrame:
        # Logarithmic size classes, each spread over as many buckets as the table needs.
        level = F.floor(4 * F.log2(F.col("size") + 1)).cast("long")
        bucket = lambda d: d.withColumn("bucket", level * spread + F.pmod("mark", F.lit(spread)))
        return rank_within(bucket(df), "group", "bucket", [F.col("size"), F.col("mark")], counted=bucket(narrow)) \
            .join(F.broadcast(spark.createDataFrame(plan, schema)), F.col("group") == F.col("name"))

    offsets = nearest_offsets(ranked(narrow, table), aims, starts)
    reach = lambda rank: F.floor(F.col("start") + rank * F.col("rate"))
    taken = ranked(sized, [(*r[:-1], offset) for r, offset in zip(table, offsets)]) \
        .withColumn("copies", (reach(F.col("rank") + 1) - reach(F.col("rank"))).cast("int"))
    return unpacked(taken, docs, added)


def draw_mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The documents as the mix takes them: each row as often as ``copies`` says."""
    rows = docs.select(F.struct(*[named(c) for c in docs.columns]).alias("row"), named(source).alias("source"),
                       named(key).alias("doc_id"), F.xxhash64(named(text)).alias("text"),
                       F.regexp_count(named(text), F.lit(WORD)).alias("words"))
    taken = mix_sources(rows, size="words", **options)
    return unpacked(taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs, [])


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = Tables(spark, folder).documents
    counted = docs.select("doc_id", "source", F.crc32(F.col("text").cast("binary")).alias("text"),
                          F.regexp_count("text", F.lit(WORD)).alias("words"))
    return mix_sources(counted, size="words").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
