"""Benchmark passages against brute force, on invented texts with NULL and repeated ids."""

import hashlib
import random
import re

from starmart.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matches_brute_force(spark):
    rng = random.Random(9)
    make = lambda n: " ".join(rng.choice(["Ab", "cd,", "é", "x1", "(you)", "été"]) + str(rng.randrange(40)) for _ in range(n))
    passage, short = make(14), "one Two three"
    items = [("q1", passage), ("q2", passage + " " + make(5)), ("q3", short), ("q4", None), ("q5", "..."), ("q3b", short)]
    texts = [(1, make(30) + " " + passage), (1, make(20)), (1, make(20)), (None, passage.upper() + " " + make(3)), (None, make(12)), (None, None),
             (2, "zero ONE, two; three four one two three"), (2, "zero ONE, two; three four one two three"), (3, make(4000) + passage + passage), (4, "")]
    got = decontamination.find_contamination(
        spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, row string"),
        spark.createDataFrame(items, "item_id string, text string")).collect()
    want = []
    for i, text in texts:
        words, hit, found = _words(text), set(), set()
        for item, body in items:
            known = _words(body)
            size = min(10, len(known))
            windows = {tuple(known[k:k + size]) for k in range(len(known) - size + 1)} if known else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two")], "item_id string, text string")
    assert decontamination.find_contamination(rows.where("false"), items).count() == 0
    assert [r.n_hit for r in decontamination.find_contamination(rows, items.where("false")).collect()] == [0]
