"""Document fingerprints against exact shingle sets, on invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import fingerprints


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    make = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    long, short = make(20_000), make(60)
    return [(1, long), (2, " ".join(long.split()[4000:6000])), (3, short), (4, short.upper()), (5, short[:150] + " " + make(20)),
            (6, None), (7, ""), (8, " \n\t "), (9, "one two"), (10, make(20)), (10, make(20))]


@pytest.fixture(scope="module")
def sketched(spark, texts):
    # "hashes" and "n_shingles" are columns of the input whose names clash with parts of a sketch.
    rows = spark.createDataFrame([(i, t, "a", k) for k, (i, t) in enumerate(texts)], "doc_id long, text string, hashes string, n_shingles int")
    return fingerprints.add_fingerprints(rows, {"text": "found"}).cache()


def test_containment_of_unequal_documents(sketched, texts):
    a, b = (sketched.select(F.col("n_shingles").alias(f"{x}_row"), F.col("found").alias(x)) for x in "ab")
    got = {(r.a_row, r.b_row): r.share for r in
           a.crossJoin(b).select("a_row", "b_row", fingerprints.containment(F.col("a"), F.col("b")).alias("share")).collect()}
    assert len(got) == len(texts) ** 2
    for (i, j), share in got.items():
        one, other = _shingles(texts[i][1]), _shingles(texts[j][1])
        exact = len(one & other) / min(len(one), len(other)) if one and other else float(not one and not other)
        assert abs(share - exact) < 0.2 and (share == 1 or one != other)
    assert got[0, 1] == 1 and got[0, 2] == 0


def test_equal_texts_have_equal_fingerprints(sketched):
    found = {r.n_shingles: r.f for r in sketched.select("n_shingles", fingerprints.fingerprint(F.col("found")).alias("f")).collect()}
    assert found[2] == found[3] != found[4] and found[5] == found[6] == found[7] == "" and found[8]


def test_merged_fingerprints_hold_their_documents(sketched):
    merged = fingerprints.merge_fingerprints(sketched.where("doc_id in (1, 3)"), "found", ["hashes"])
    assert merged.columns == ["hashes", "hash"] and merged.count() == merged.select("hash").distinct().count()
    share = {r.doc_id: r.contained for r in fingerprints.contained_share(sketched.where("doc_id < 10"), "found", merged).collect()}
    assert share[1] == share[2] == share[3] == share[4] == 1 and 0.2 < share[5] < 1 and 6 not in share


def test_empty_table(sketched):
    assert fingerprints.add_fingerprints(sketched.where("false"), {"text": "more"}).count() == 0
