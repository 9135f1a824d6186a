"""Words that set a title's plot apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.ratings import _LATEST_RATINGS_SQL, latest_usable_ratings, ratings_fields
from marquee.session import work_dir
from marquee.sources.sinks import save_table
from marquee.sources.tables import Tables

WORDS = r"[\p{L}\p{M}\p{Nd}]+"


def plot_words(responses: DataFrame) -> DataFrame:
    """``(key, word, occurrences)`` for the words of each title's newest usable plot."""
    plots = latest_usable_ratings(responses, ratings_fields("Plot")).select("key", F.col("r.Plot").alias("plot")).where("plot <> 'N/A'")
    words = F.transform(F.regexp_extract_all("plot", F.lit(WORDS), F.lit(0)), F.lower)
    return plots.select("key", F.explode(words).alias("word")).groupBy("key", "word").agg(F.count("*").alias("occurrences"))


def keywords(words: DataFrame, k: int = 10) -> DataFrame:
    """Each plot's ``k`` words of greatest weight: occurrences times the logarithm of how rare the word is.

    ``words`` is read several times and should be a saved table.
    """
    total = words.select("key").distinct().count()
    plots = words.groupBy("word").agg(F.count("*").alias("plots"))
    # A plot has few words on average, so few words can be in more than a thousandth of all
    # plots. They are broadcast, and no word left has many rows to join.
    common = F.col("plots") > total // 1000
    frequent = F.broadcast(plots.where(common).withColumnRenamed("plots", "many"))
    known = words.join(frequent, "word", "left")
    rare = known.where("many is null").drop("many").join(plots.where(~common), "word")
    every = known.where("many is not null").withColumnRenamed("many", "plots").unionByName(rare).where(F.col("plots") < total)
    weighted = every.withColumn("weight", F.col("occurrences") * F.log(F.lit(total) / F.col("plots")))
    best = Window.partitionBy("key").orderBy(F.desc("weight"), "word")
    return weighted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("key", "word", "occurrences", "plots", "weight")


def plot_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every title's ten words that are frequent in its plot and rare in others."""
    return keywords(save_table(plot_words(Tables(spark, folder).responses), work_dir(spark, "plot_keywords") + "/words"))


PLOT_KEYWORDS_SQL = f"""
WITH l AS ({_LATEST_RATINGS_SQL}),
u AS (SELECT key, CASE WHEN json_valid(body) THEN body END AS b FROM l WHERE status = 200),
o AS (SELECT key, b->>'Plot' AS plot FROM u WHERE json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.Title'), 'NULL') <> 'NULL'
        AND coalesce(json_type(b, '$.imdbID'), 'NULL') <> 'NULL'),
w AS (SELECT key, lower(unnest(regexp_extract_all(plot, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM o WHERE plot <> 'N/A'),
c AS (SELECT key, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS plots, (SELECT count(DISTINCT key) FROM c) AS n FROM c)
SELECT key, word, occurrences, plots, occurrences * ln(n / plots) AS weight FROM d WHERE plots < n
QUALIFY row_number() OVER (PARTITION BY key ORDER BY occurrences * ln(n / plots) DESC, word COLLATE "C") <= 10
"""
