"""Source connectors on small made-up files and tables."""

import pytest

from starmart.sources import csv as csv_source
from starmart.sources.store import TableStore


def test_csv_reader_keeps_text_and_nulls(spark, tmp_path):
    # Made-up review rows: a byte-order mark, doubled quotes, a quoted line
    # break, an empty quoted title and an empty unquoted one.
    text = ('﻿review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,"","say ""hi""\r\nsecond line",2018-01-01 00:00:00,2018-01-02 10:11:12\n'
            'r2,o2,,,"  padded  ",2018-01-03 00:00:00,\n')
    path = tmp_path / "reviews.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = {r["review_id"]: r for r in csv_source.read_csv_table(spark, str(path), "reviews").collect()}
    assert rows["r1"]["review_comment_title"] == ""
    assert rows["r1"]["review_comment_message"] == 'say "hi"\r\nsecond line'
    assert rows["r2"]["review_comment_title"] is None and rows["r2"]["review_score"] is None
    assert rows["r2"]["review_comment_message"] == "  padded  "
    assert rows["r2"]["review_answer_timestamp"] is None
    assert str(rows["r1"]["review_answer_timestamp"]) == "2018-01-02 10:11:12"


def test_csv_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                    "c1,p1,01001,são paulo,SP\n", encoding="utf-8")
    row = csv_source.read_csv_table(spark, str(path), "customers").first()
    assert (row["customer_zip_code_prefix"], row["customer_city"]) == ("01001", "são paulo")


def test_damaged_records_are_set_aside(spark, tmp_path):
    # Made-up files: short, long and unconvertible records between good ones with quotes, commas and line breaks.
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    good = 'r1,o1,5,"a ""b"", c","two\nlines, of text",2018-01-01 00:00:00,2018-01-02 10:00:00\nr2,o2,,,"",,\n'
    bad = 'r3,o3\nr4,o4,n/a,"x,\ny",,,\nr5,o5,1,a,b,2018-01-01 00:00:00,soon\nr6,o6,1,a,b,,,extra\n'
    (tmp_path / "reviews.csv").write_text(header + good + bad)
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):  # a rerun replaces both tables
        got = csv_source.load_flat_files_with_rejects(spark, {"reviews": str(tmp_path / "reviews.csv")}, store)
        assert sorted(tuple(r)[1:4] for r in got.collect()) == [
            ("r3", "missing_fields", "review_score"), ("r4", "unconvertible", "review_score"),
            ("r5", "unconvertible", "review_answer_timestamp"), ("r6", "surplus_fields", None)]
        staged = {r.review_id: r for r in store.read("reviews").collect()}
        assert set(staged) == {"r1", "r2"} and staged["r1"].review_comment_message == "two\nlines, of text"
        assert (staged["r2"].review_score, staged["r2"].review_comment_title, staged["r2"].review_comment_message) == (None, None, "")
    assert store.read("reviews_rejects").where("first_field = 'r4'").first().record == 'r4,o4,n/a,"x,\ny",,,'
