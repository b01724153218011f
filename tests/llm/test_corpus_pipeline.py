"""The pipeline's stages on invented documents with NULL and repeated ids."""

import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    return {name: make(n) for name, n in (("a", 80), ("b", 90), ("c", 70), ("d", 60), ("passage", 30), ("bench", 12))}


def _run(spark, tmp_path, stage, rows, items=()):
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").coalesce(1).write.parquet(f"{tmp_path}/in")
    spark.createDataFrame(list(items), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = stage(spark, spark.read.parquet(f"{tmp_path}/in"), str(tmp_path))
    assert got.columns == list(pipeline.COLUMNS)
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=repr)


def test_one_of_each_group_stays_whatever_the_ids(spark, tmp_path, texts):
    a, b, c = texts["a"], texts["b"], texts["c"]
    rows = [(1, a), (1, a), (2, b), (2, a + " end"), (None, b), (None, c), (None, None)]
    assert _run(spark, tmp_path, pipeline.drop_near_duplicates, rows) == sorted([(1, a), (2, b), (None, c), (None, None)], key=repr)


def test_repeated_passage_stays_once(spark, tmp_path, texts):
    a, b, passage = texts["a"], texts["b"], texts["passage"]
    got = _run(spark, tmp_path, pipeline.cut_repeated_text, [(5, a + passage), (5, passage + b), (None, passage), (None, "")])
    assert got == sorted([(5, a + passage), (5, b), (None, ""), (None, "")], key=repr)


def test_contaminated_rows_go_and_clean_ones_stay(spark, tmp_path, texts):
    a, b, bench = texts["a"], texts["b"], texts["bench"]
    rows = [(3, a), (3, b + " " + bench), (None, bench + " " + a), (None, b), (4, None)]
    got = _run(spark, tmp_path, pipeline.drop_contaminated, rows, [("q", bench)])
    assert got == sorted([(3, a), (None, b), (4, None)], key=repr)


def test_poor_texts_go(spark, tmp_path, texts):
    rows = [(1, texts["a"]), (1, texts["b"]), (None, texts["c"]), (None, None), (2, ""), (3, "too short"), (4, "same again " * 50)]
    assert _run(spark, tmp_path, pipeline.drop_poor_quality, rows) == sorted([(1, texts["a"]), (1, texts["b"]), (None, texts["c"])], key=repr)
    assert _run(spark, f"{tmp_path}/none", pipeline.drop_poor_quality, []) == []
