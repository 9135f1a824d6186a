"""Stacking payloads whose fields drift."""

from marquee.plans.wide import flattened_payloads, union_evolving
from marquee.sources.tables import Tables


def test_union_fills_missing_and_aligns_clashing_types(spark):
    a = spark.createDataFrame([(1, "x")], "id long, title string")
    b = spark.createDataFrame([("2", ["g"])], "id string, genres array<string>")
    c = spark.createDataFrame([(3, {"k": 1})], "ID long, extra struct<k:int>")
    rows = {r.id: r for r in union_evolving(a, b, c).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].title == "x" and rows["1"].genres is None
    assert rows["2"].genres == ["g"] and rows["3"].extra.k == 1


def test_union_keeps_every_payload_row(spark, sf001):
    parts = flattened_payloads(Tables(spark, sf001).responses)
    stacked = union_evolving(*parts)
    assert stacked.count() == sum(p.count() for p in parts)
    assert {r.provider for r in stacked.select("provider").distinct().collect()} == \
        {"ratings", "search", "catalog"}
