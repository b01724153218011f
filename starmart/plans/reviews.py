"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import compose_lower
from starmart.sources.tables import read_sources

LOW_SCORES, HIGH_SCORES = [1, 2], [4, 5]
# A letter, then letters and the marks that belong to them.
WORD = r"\p{L}[\p{L}\p{M}]*"


def words_by_score(reviews: DataFrame) -> DataFrame:
    """Every word of low or high reviews with how many of each have it, and their share.

    A review is counted once per word, and repeated review rows once."""
    told = (reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isin(LOW_SCORES + HIGH_SCORES))
            .select("review_id", "order_id", "review_score", "review_comment_message").dropDuplicates(["review_id", "order_id"])
            .withColumn("low", F.col("review_score").isin(LOW_SCORES)))
    total = told.agg(F.count_if("low").alias("all_low"), F.count_if(~F.col("low")).alias("all_high"))
    words = F.array_distinct(F.regexp_extract_all(compose_lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    found = told.select("low", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    share = lambda n, of: F.when(F.col(of) > 0, F.col(n) / F.col(of))
    return found.crossJoin(F.broadcast(total)).select(  # one row of totals
        "word", "low_reviews", "high_reviews", share("low_reviews", "all_low").alias("low_share"),
        share("high_reviews", "all_high").alias("high_share"))


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of bad and good reviews, to show what customers complain about."""
    return words_by_score(read_sources(spark, source_dir, ["reviews"])["reviews"])


REVIEW_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score <= 2 AS low, review_comment_message AS text FROM reviews
           WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)),
t AS (SELECT count(*) FILTER (WHERE low) AS all_low, count(*) FILTER (WHERE NOT low) AS all_high FROM r),
w AS (SELECT low, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '\p{L}[\p{L}\p{M}]*'))) AS word FROM r)
SELECT word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS high_reviews,
       count(*) FILTER (WHERE low) / nullif(any_value(all_low), 0) AS low_share,
       count(*) FILTER (WHERE NOT low) / nullif(any_value(all_high), 0) AS high_share
FROM w, t GROUP BY word"""
