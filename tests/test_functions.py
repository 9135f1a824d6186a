"""Column expressions: money text, integral text, URL stems, labels, encoding, names, profile."""

from pyspark.sql import functions as F

from marquee.functions.text import (export_date, form_encode, leading_label, normalise_name,
                                    snapshot_name, strict_long, url_path_stem, usd_to_long)
from marquee.operators.profile import profile_columns


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_usd_to_long(spark):
    values = ["$1,234", "N/A", None, "$3,000,000,000", "$", "", "-$5", "–", "$99999999999999999999"]
    assert one_col(spark, values, usd_to_long) == [1234, None, None, 3000000000, None, None, 5,
                                                    None, None]


def test_strict_long(spark):
    values = ["1994", "+7", "-3", " 12", "1994.0", "7.5", "12\n", "\\N", None,
              "99999999999999999999"]
    assert one_col(spark, values, strict_long) == [1994, 7, -3, None, None, None, None, None,
                                                    None, None]


def test_url_path_stem(spark):
    values = ["https://boxoffice.example/title/tt0000001/?ref_=x",
              "https://boxoffice.example/release/rl123/?ref_=x",
              "/a.b.tsv.gz", "https://h.example/p/file.json#frag"]
    assert one_col(spark, values, url_path_stem) == ["tt0000001", "rl123", "a.b.tsv", "file"]
    assert one_col(spark, ["/a.b.tsv.gz", "title.basics.tsv.gz"],
                   lambda c: url_path_stem(c, 2)) == ["a.b", "title.basics"]


def test_leading_label(spark):
    values = ["Domestic (40%)", "Worldwide", "42 things", "International (60%)"]
    assert one_col(spark, values, leading_label) == ["AllDomestic", "AllWorldwide",
                                                     "All42 things", "AllInternational"]


def test_form_encode(spark):
    values = ["Valley of Wend", "A*B~C", "Éclat: 2/3", "a.b-c_d"]
    assert one_col(spark, values, form_encode) == ["Valley+of+Wend", "A%2AB%7EC",
                                                   "%C3%89clat%3A+2%2F3", "a.b-c_d"]


def test_normalise_name(spark):
    values = ["  The  Electric\tVoyage ", "THE ELECTRIC VOYAGE", " ", "Å  B"]
    assert one_col(spark, values, normalise_name) == ["the electric voyage", "the electric voyage",
                                                      "", "å b"]


def test_export_date_and_snapshot_name(spark):
    df = spark.createDataFrame([("movie_ids_03_15_2026.json.gz",)], "f string")
    row = df.select(export_date("f").alias("d"),
                    snapshot_name(F.lit("2026-03-16").cast("date")).alias("n")).first()
    assert str(row.d) == "2026-03-15"
    assert row.n == "movie_ids_03_15_2026.json.gz"


def test_profile_rule_order(spark):
    # Made-up columns, one per rule of the profile.
    rows = [("$1,234", "$1.50", "$5", "/a.jpg", "1994", None, 7, ["x"]),
            ("N/A", "x", "see http docs", "b", None, None, 8, None),
            (None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, "
                                     "f string, g int, h array<string>")
    got = {r["column"]: r["type"] for r in profile_columns(df).collect()}
    assert got == {"a": "usd", "b": "string", "c": "url", "d": "artwork", "e": "string",
                   "f": "string", "g": "int", "h": "list"}
