"""Hop growth, connected components and heavy hitters against brute force."""

from collections import Counter, defaultdict

from marquee.operators import graph
from marquee.operators.graph import connected_components, restart_walk
from marquee.operators.profile import heavy_hitters
from marquee.plans.subset import credit_graph_components, seed_hop_closure, select_people
from marquee.sources.tables import Tables


def entries_of(rows):
    links = defaultdict(set)
    for r in rows:
        if r.knownForTitles is not None and r.knownForTitles != "\\N":
            links[r.nconst] |= set(r.knownForTitles.split(","))
    return links


def brute_components(people, links):
    parent = {p: p for p in people}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = defaultdict(list)
    for p, ts in links.items():
        for t in ts:
            by_title[t].append(p)
    for ps in by_title.values():
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    label = {p: find(p) for p in people}
    groups = defaultdict(list)
    for p, c in label.items():
        groups[c].append(p)
    return {p: (min(groups[c]), len(groups[c])) for p, c in label.items()}


def test_components_match_union_find(spark, tiny):
    nb = Tables(spark, tiny).name_basics
    rows = nb.collect()
    want = brute_components([r.nconst for r in rows], entries_of(rows))
    got = {r.nconst: (r.component, r.size) for r in credit_graph_components(nb).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    # A long path converges to one label.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)],
                                  "src string, dst string")
    labels = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(labels.values()) == {"n000"} and len(labels) == 41


def brute_hops(rows, seeds, max_hops):
    links = entries_of(rows)
    by_title = defaultdict(set)
    for p, ts in links.items():
        for t in ts:
            by_title[t].add(p)
    hop = {s: 0 for s in seeds}
    frontier = set(seeds)
    for h in range(1, max_hops + 1):
        nxt = set()
        for p in frontier:
            for t in links.get(p, ()):
                nxt |= by_title[t]
        nxt -= set(hop)
        if not nxt:
            break
        for p in nxt:
            hop[p] = h
        frontier = nxt
    return hop


def test_hop_closure_matches_breadth_first_search(spark, sf001):
    t = Tables(spark, sf001)
    seeds = [r.nconst for r in select_people(t.name_basics, t.wanted, exact=True).collect()]
    rows = t.name_basics.collect()
    for max_hops in (1, 3):
        got = {r.nconst: r.hop for r in seed_hop_closure(t.name_basics, t.wanted, max_hops).collect()}
        assert got == brute_hops(rows, seeds, max_hops)


def test_heavy_hitters_within_tolerance(spark):
    # One value holds a third of all rows; a few are moderately frequent; the rest are rare.
    values = ["hot"] * 30000 + [f"warm{i}" for i in range(10) for _ in range(1500)] + \
             [f"rare{i}" for i in range(55000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(8)
    n = len(values)
    exact = Counter(values)
    got = {r.item: r.estimate for r in heavy_hitters(df, "v", support=0.01).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.005 * n


def test_known_title_heavy_hitters_on_landed_dump(spark, sf001):
    from marquee.plans.wide import known_title_heavy_hitters
    nb = Tables(spark, sf001).name_basics
    pairs = set()
    for r in nb.collect():
        if r.knownForTitles != "\\N":
            pairs |= {(r.nconst, e) for e in r.knownForTitles.split(",")}
    counts = Counter(t for _, t in pairs)
    n = len(pairs)
    got = {r.tconst: r.people_estimate for r in known_title_heavy_hitters(nb).collect()}
    assert all(t in got for t, c in counts.items() if c >= 0.01 * n)
    assert all(counts[t] >= 0.005 * n and abs(e - counts[t]) <= 0.005 * n for t, e in got.items())


def test_approximate_gross_quantiles_within_rank_tolerance(spark, sf001):
    from marquee.plans.boxoffice import approx_gross_quantiles, box_office_page_parse
    parsed = box_office_page_parse(Tables(spark, sf001).responses)
    values = sorted(r.all_worldwide for r in parsed.where(
        "release_group = 'Original Release' and all_worldwide is not null").collect())
    n = len(values)
    for r in approx_gross_quantiles(parsed).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_approximate_distinct_keys_within_five_percent(spark, sf001):
    from marquee.plans.responses import approx_distinct_keys
    resp = Tables(spark, sf001).responses
    exact = {}
    for r in resp.select("provider", "key", "status").distinct().collect():
        exact.setdefault((r.provider, r.status == 200), set()).add(r.key)
    got = {(r.provider, r.ok): r.keys_estimate for r in approx_distinct_keys(resp).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        assert abs(got[k] - len(keys)) <= 0.05 * len(keys)


def test_walk_shares_equal_those_of_a_walk_followed_step_by_step(spark):
    links = [(f"n{i}", f"t{(i * i + k) % 23}") for i in range(40) for k in range(i % 4)] + [("far", "own"), ("n1", "t1"), ("n1", None)]
    df = spark.createDataFrame(links, "nconst string, tconst string")
    starts = ["n1", "n2", "n2", "without links"]
    got = {r.nconst: r.score for r in restart_walk(df, spark.createDataFrame([(s,) for s in starts], "nconst string")).collect()}
    titles, people = defaultdict(set), defaultdict(set)
    for n, t in links:
        if t:
            titles[n].add(t)
            people[t].add(n)
    share = {"n1": 0.5, "n2": 0.5}
    for _ in range(250):
        after = defaultdict(float, {"n1": 0.075, "n2": 0.075})
        for n, s in share.items():
            for t in titles[n]:
                for m in people[t]:
                    after[m] += 0.85 * s / len(titles[n]) / len(people[t])
        share = after
    assert got.keys() == share.keys() and "far" not in got
    assert all(abs(got[n] - s) < 1e-10 for n, s in share.items())
    assert restart_walk(df, spark.createDataFrame([], "nconst string")).count() == 0


def test_walk_moves_numbers_and_cuts_popular_titles(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([(f"n{i}", f"t{k}") for i in range(12) for k in {0, i % 3}], "nconst string, tconst string")
    shares = lambda: {r.nconst: r.score for r in restart_walk(df, df.where("nconst = 'n1'"), restart=0.9).collect()}
    whole = shares()
    monkeypatch.setattr(graph, "SLICE", 5)
    monkeypatch.setattr(graph, "work_dir", lambda *_: str(tmp_path / "walk"))
    cut = shares()
    links = spark.read.parquet(str(tmp_path / "walk" / "weighted"))
    assert not {kind for _, kind in links.dtypes} - {"bigint", "double", "int"}
    assert links.where("slice > 0").count() > 0
    assert cut.keys() == whole.keys() and all(abs(cut[n] - whole[n]) < 1e-12 for n in whole)
