"""Toxicity on odd input: no labels, labels without documents, repeated rows, long texts."""

from starmart.llm import toxicity


def test_odd_labels_and_texts(spark):
    # Made-up texts; "grubble" stands for an offensive word.
    clean, bad = "the river runs past the old mill. stones lie in it", "the river runs. you grubble fool. stones lie in it"
    rows = [(i, bad if i % 3 == 0 else clean) for i in range(60)] + [(None, bad), (100, None), (101, ""), (0, bad), (102, clean * 5_000 + " grubble")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] * 2 + [(None, 1), (5, None), (900, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    scores = [(r.doc_id, r.score) for r in toxicity.score_toxicity(documents, model).collect()]
    assert len(scores) == len(rows)
    assert all((score >= 0.3) == (i is None or i == 102 or i < 60 and i % 3 == 0) for i, score in scores)
    for none in (labels.where("false"), labels.where("toxic = 0"), labels.where("doc_id = 900")):
        assert all(r.score < 0.3 for r in toxicity.score_toxicity(documents, toxicity.train(documents, none)).collect())
    assert toxicity.score_toxicity(documents.where("false"), toxicity.train(documents.where("false"), labels)).count() == 0
