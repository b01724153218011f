"""Streaming jobs on made-up rows."""

from pyspark.sql import functions as F

from starmart.operators.keys import number_in_order
from starmart.streaming import jobs
from tests.cases import customer, order, table


def test_each_bucket_is_written_as_one_file(spark, tmp_path):
    for ids in (["o1", "o2"], ["o2", "o3", "o4"]):
        batch = table(spark, "order_headers", [order(i, "c", "2018-01-01 10:00:00") for i in ids])
        jobs.upsert_fulfillment_batch(batch, str(tmp_path), buckets=1)
    assert len(list((tmp_path / "snapshot" / "order_bucket=0").glob("*.parquet"))) == 1
    assert spark.read.parquet(f"{tmp_path}/snapshot").count() == 4


def test_states_are_joined_before_the_stream_starts(spark, tmp_path, monkeypatch):
    review = {"review_id": "r", "order_id": "o", "review_score": 1}
    table(spark, "reviews", [review]).write.parquet(f"{tmp_path}/landing")
    seen, route = [], jobs.route_low_scores
    monkeypatch.setattr(jobs, "route_low_scores", lambda reviews, states: seen.append(states) or route(reviews, states))
    out = jobs.stream_low_score_reviews(
        spark, f"{tmp_path}/landing", table(spark, "order_headers", [order("o", "c", "2018-01-01 10:00:00")]),
        table(spark, "customers", [customer("c", "P", "01001", state="rj")]), f"{tmp_path}/out", f"{tmp_path}/checkpoint", 2)
    assert [tuple(r) for r in out.collect()] == [("r", "o", 1, False, "RJ")]
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_numbered_in_their_order_without_a_shuffle(spark):
    rows = spark.range(10, numPartitions=3).withColumn("_sk_row_id", F.monotonically_increasing_id()).checkpoint()
    numbered = number_in_order(rows, "n")
    assert [tuple(r) for r in numbered.orderBy("id").collect()] == [(i, i + 1) for i in range(10)]
    assert "rangepartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
