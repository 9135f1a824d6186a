"""URL verdicts: rules against a plain reading, and what templates learn from them."""

from marquee.llm import urls

SCHEMA = "page_id long, url string"


def verdicts(spark, addresses, **options):
    df = spark.createDataFrame(list(enumerate(addresses)), SCHEMA)
    return [r for r in urls.judge_urls(df, **options).orderBy("page_id").collect()]


def plain_rule(host, path, rules):
    fits = [(len(h + p), h + p, say) for h, p, say in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def test_hosts_paths_and_rules_equal_a_plain_reading(spark, tiny):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?q#f", "x://example.org#/es/", "http://notexample.org/es/", "http://b.com/fr/a\nb?c",
           "http://com/de/", "http://net/a://b/c", "http://é.ORG/ünï"]
    addresses = odd + [r.url for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()]
    for r in verdicts(spark, addresses):
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        for mark in "?#":
            rest = rest.split(mark, 1)[0]
        host, slash, path = rest.partition("/")
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        assert (r.host, r.path) == (host, slash + path), r.url
        rule, say = plain_rule(r.host, r.path, urls.RULES)
        assert r.rule == rule and r.verdict == (say or r.verdict)


def test_without_examples_everything_is_allowed(spark):
    assert {r.verdict for r in verdicts(spark, ["http://a.net/x", "http://b.net/y", None])} == {"allow"}
    assert verdicts(spark, []) == []


def test_templates_block_what_resembles_blocked_examples_of_the_host(spark):
    rules = [("shop.example", f"/cart/{i}", "block") for i in range(1, 9)] + [("shop.example", "/help/", "allow")]
    addresses = [f"http://shop.example/cart/{i}{k}" for i in range(1, 9) for k in range(30)] + [f"http://shop.example/help/{i}" for i in range(200)]
    unknown = [f"http://shop.example/cart/{i}" for i in ("0a", "0b")] + ["http://other.example/cart/0a", "http://shop.example/about"]
    found = verdicts(spark, addresses + unknown, rules=rules)[-4:]
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow"] and all(r.rule is None for r in found)
