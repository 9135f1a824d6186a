"""Quality rules in a short-circuit cascade, cheapest rejection first.

A rule is a condition under which a text is rejected. Each rule is timed on a
sample of the rows, and the share it rejects there is counted; rules then run in
order of rejections per second, and a row that one rule rejects is never shown to
the rules after it. The order changes the work and which rule is named, never
which rows are kept.

All of it is DataFrame expressions. Repeated word windows are found inside each
text's own arrays, so texts are never split into rows. Windows are compared by
64-bit hashes: even in a text of 5,000,000 words, two different windows are
confused once in a million texts.

Defined results: null and empty texts have no words and fail the word minimum;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import named, row_struct, unpacked
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import Tables

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of each text's words, their characters, symbols, repeated lines and words in repeated 3-word windows."""
    body = F.coalesce(F.col("body"), F.lit(""))
    df = docs.select(row_struct(docs, MEASURES).alias("row"), named(text).alias("body"))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select("row", F.filter(F.split(body, SPACE, -1), lambda w: w != "").alias("words"), lines.alias("lines"),
                   F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place"))
    df = df.select(
        "row", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window).alias("windows"))
    df = df.withColumn("windows", F.sort_array("windows"))  # brings equal windows together
    same = lambda x, i: F.coalesce(F.get("windows", i)["hash"] == x["hash"], F.lit(False))
    df = df.withColumn("again", F.filter("windows", lambda x, i: same(x, i + 1) | same(x, i - 1))) \
        .withColumn("again", F.sort_array(F.transform("again", lambda x: x["place"])))
    # Each repeated window covers three words, less those that the next one covers too.
    covered = F.transform("again", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - p, F.lit(3))))
    df = df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
    return unpacked(df, docs, MEASURES)


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rules on measured documents; a row is rejected where a condition holds."""
    body = F.coalesce(named(text), F.lit(""))
    return {
        "too few words": F.col("n_words") < 50,
        "repeated windows": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 20 * F.col("n_symbols") > F.col("word_chars"),
        "word length": (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words")),
        "repeated lines": 3 * F.col("n_dup_lines") > F.size(F.split(body, "\n", -1)),
        "capitals": 2 * F.regexp_count(body, F.lit(r"\p{Lu}")) > F.col("word_chars"),
        "shouting": 3 * F.regexp_count(body, F.lit("!!")) > F.col("n_words"),
    }


def ordered(docs: DataFrame, rules: dict[str, Column], sample: int = 2_000, runs: int = 3) -> list[str]:
    """The rules' names by rejections per second on about ``sample`` rows, most first."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.sample(min(1.0, sample / max(1, docs.count())), seed=1).checkpoint()

    def seconds(condition: Column) -> tuple[float, int]:
        took, rejected = [], 0
        for _ in range(runs):
            began = time.perf_counter()
            rejected = rows.agg(F.count_if(condition)).first()[0]
            took.append(time.perf_counter() - began)
        return min(took), rejected

    idle = seconds(F.lit(False))[0]
    worth = {}
    for name, condition in rules.items():
        took, rejected = seconds(condition)
        worth[name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(docs: DataFrame, rules: dict[str, Column], order: list[str] | None = None, sample: int = 2_000) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in ``order`` that rejects the row."""
    first = F.lit(None).cast("string")
    for name in reversed(order or ordered(docs, rules, sample)):
        first = F.when(rules[name], F.lit(name)).otherwise(first)  # later branches aren't evaluated
    added = ["kept", "rejected_by"]
    rows = docs.select(row_struct(docs, added).alias("row"), first.alias("rejected_by"))
    return unpacked(rows.withColumn("kept", F.col("rejected_by").isNull()), docs, added)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, whether it fails the basic minimum, and whether all rules keep it."""
    docs = Tables(spark, folder).documents.select("doc_id", "text")
    rules, total = default_rules(), docs.count()
    # The order comes from a sample measured apart, so that all other rows are measured once.
    order = ordered(measure(docs.sample(min(1.0, 2_000 / max(1, total)), seed=2)), rules)
    basic = rules["too few words"] | rules["repeated windows"]
    return cascade(measure(docs), rules, order).select("doc_id", *MEASURES, basic.alias("base_failed"), "kept")
