"""Custom operators checked against brute-force versions on small made-up inputs."""

import math
import random

from pyspark.sql import functions as F

from starmart.functions.geo import EARTH_RADIUS_KM
from starmart.operators import keys, ordered
from starmart.operators.graph import connected_components
from starmart.operators.sketches import heavy_hitters
from starmart.plans.geography import robust_centroids
from tests.cases import table


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlng = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlng / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _robust_brute(points, radius=25.0, max_rounds=50):
    kept = list(points)
    rounds = 0
    while True:
        rounds += 1
        c = (sum(p[0] for p in kept) / len(kept), sum(p[1] for p in kept) / len(kept))
        far = [p for p in kept if _haversine(p, c) > radius]
        if not far or len(far) == len(kept) or rounds == max_rounds:
            if far and len(far) < len(kept):
                kept = [p for p in kept if _haversine(p, c) <= radius]
            return c, len(kept), len(points) - len(kept), rounds
        kept = [p for p in kept if _haversine(p, c) <= radius]


def test_robust_centroids_match_brute_force(spark):
    rnd = random.Random(3)
    data = {}
    for z in range(12):
        base = (-23.0 + z * 0.7, -46.0 - z * 0.5)
        pts = [(base[0] + rnd.uniform(-0.05, 0.05), base[1] + rnd.uniform(-0.05, 0.05)) for _ in range(8)]
        pts += [pts[0]] * 3                                     # repeated rows count
        pts += [(base[0] + 2.0 + 0.1 * k, base[1]) for k in range(z % 4)]   # strays, in a chain
        data[f"{z:05d}"] = pts
    data["99999"] = [(-10.0, -40.0), (10.0, 40.0)]                  # every point far: drop none
    rows = [{"geolocation_zip_code_prefix": z, "geolocation_lat": p[0], "geolocation_lng": p[1]}
            for z, pts in data.items() for p in pts]
    rows.append({"geolocation_zip_code_prefix": "00000", "geolocation_lat": None, "geolocation_lng": -46.0})
    got = {r["zip_code_prefix"]: r for r in robust_centroids(table(spark, "geolocation", rows)).collect()}
    assert set(got) == set(data)
    for z, pts in data.items():
        c, kept, dropped, rounds = _robust_brute(pts)
        r = got[z]
        assert (r["points_kept"], r["points_dropped"], r["rounds"]) == (kept, dropped, rounds), z
        assert abs(r["latitude"] - c[0]) < 1e-9 and abs(r["longitude"] - c[1]) < 1e-9


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"p{rnd.randrange(60):02d}", f"s{rnd.randrange(15):02d}") for _ in range(50)]
    edges += [("p90", "s90"), ("p91", "s90"), ("p91", "s91")]      # a chain
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in connected_components(df).collect()}
    assert got == want


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(9)
    keys_ = [f"hot{k}" for k in range(4) for _ in range(400 + 100 * k)]
    keys_ += [f"k{rnd.randrange(3000)}" for _ in range(20000)]
    rnd.shuffle(keys_)
    df = spark.createDataFrame([(k,) for k in keys_], "product_id string").repartition(7)
    n = len(keys_)
    exact = {}
    for k in keys_:
        exact[k] = exact.get(k, 0) + 1
    phi, eps = 0.01, 0.002
    got = {r["product_id"]: r["estimated_count"] for r in heavy_hitters(df, "product_id", phi, eps).collect()}
    for k, c in exact.items():
        if c >= phi * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= (phi - eps) * n and abs(est - exact[k]) <= eps * n


def test_percentiles_and_ranks_single_and_distributed(spark):
    rnd = random.Random(11)
    data = [(rnd.choice(["A", "B", None]), rnd.randrange(40)) for _ in range(700)]
    df = spark.createDataFrame(data, "g string, v int")

    def brute(vals, q):
        s = sorted(vals)
        return s[-(-len(s) * int(q * 100) // 100) - 1]

    want = {}
    for g in ("A", "B", None):
        vals = [v for gg, v in data if gg == g]
        want[g] = (len(vals), brute(vals, 0.5), brute(vals, 0.9), brute(vals, 0.99), max(vals))
    out = ordered.nearest_rank_percentiles(df, "v", ["g"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    got = {r["g"]: (r["items"], r["p50"], r["p90"], r["p99"], r["max_v"]) for r in out.collect()}
    assert got == want
    ranked = ordered.competition_rank(df.where(F.col("g") == "A"), "v", "r", descending=True)
    vals = [v for g, v in data if g == "A"]
    for row in ranked.collect():
        assert row["r"] == 1 + sum(1 for x in vals if x > row["v"])


def test_long_chains_are_one_component(spark):
    edges = spark.range(1500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [tuple(r) for r in connected_components(edges).select("component", "component_size").distinct().collect()] == [(0, 1501)]
