"""URL filters: host and path rules first, a word model for everything they leave open.

Host names run words together, so a unigram Viterbi search splits each name
into its likeliest words, by how often these stand in the texts of the pages.  A
multinomial naive Bayes model then scores the words of host and path; it is
counted on the URLs that a rule decides, without the words that the rules test:
these would only repeat the rules.  All words stay in tables, however many.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.session import shared_dir

#: (verdict, host, path prefix)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
LONGEST_WORD = 24
NOT_LETTERS = r"[\x00-\x60\x7B-\x7F]+"
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to rows with ``url``; both are empty without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.withColumn("host", _lower(F.regexp_extract(url, after, 1))).withColumn("path", F.regexp_extract(url, after, 2))


def apply_rules(urls: DataFrame, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``rule_verdict``; NULL where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def segment(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest split of a name into words; an unknown word costs more with every letter."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = ((best[start] + costs.get(name[start:end], unknown + 2.3 * (end - start)), start)
                   for start in range(max(0, end - LONGEST_WORD), end))
        cost, start = min(options)
        best.append(cost)
        cut.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_lower(text), NOT_LETTERS), "")


def split_names(names: DataFrame, pages: DataFrame) -> DataFrame:
    """(name, words) of each distinct ``name``, split by the words in the ``html`` of the pages."""
    text = F.regexp_replace("html", MARKUP, " ")
    lexicon = (pages.select(F.explode(_words(text)).alias("word")).where(F.length("word") <= LONGEST_WORD)
               .groupBy("word").agg(F.count("*").alias("n")).checkpoint())
    total = lexicon.agg(F.sum("n")).first()[0] or 1
    unknown = math.log(total) + 2.3
    parts = F.expr(f"""array_distinct(flatten(transform(sequence(1, length(name)), i ->
        transform(sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n)))))""")
    known = (names.select("name", F.explode(parts).alias("word")).join(lexicon, "word").groupBy("name")
             .agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts")))

    def split(names: pd.Series, known: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([segment(name, {} if words is None else {w: math.log(total / n) for w, n in zip(words, found)}, unknown)
                          for name, words, found in zip(names, known, counts)], dtype=object)

    return names.join(known, "name", "left").select("name", F.pandas_udf(split, "array<string>")("name", "known", "counts").alias("words"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of each row of (page_id, url, html).

    Without ``html``, names stay whole.  Repeated rows are judged alike.  A
    URL without words, NULL included, gets the verdict that most ruled URLs
    have, and ``allow`` if no rule fits any.
    """
    shared_dir(pages.sparkSession)
    if "html" not in pages.columns:
        pages = pages.withColumn("html", F.lit(None).cast("string"))
    urls = apply_rules(split_urls(pages.select("page_id", "url")), rules)
    tested = F.array_distinct(_words(F.lit("/".join(host + path for _, host, path in rules))))
    urls = urls.withColumn("names", F.filter(_words(F.concat_ws("/", "host", "path")), lambda name: ~F.array_contains(tested, name)))
    addresses = urls.groupBy("names", "rule_verdict").agg(F.count("*").alias("n")).checkpoint()
    named = addresses.select("*", F.explode("names").alias("name"))
    split = split_names(named.select("name").distinct(), pages).checkpoint()

    blocked = F.sum(F.when(F.col("rule_verdict") == "block", F.col("n")).otherwise(0)).alias("blocked")
    ruled = F.col("rule_verdict").isNotNull()
    prior = addresses.where(ruled).agg(F.sum("n").alias("n"), blocked).first()
    start = math.log(((prior["blocked"] or 0) + 0.5) / ((prior["n"] or 0) - (prior["blocked"] or 0) + 1))
    counts = (named.where(ruled).join(split, "name").select("rule_verdict", "n", F.explode("words").alias("word"))
              .groupBy("word").agg(F.sum("n").alias("n"), blocked).checkpoint())
    whole = counts.agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    size, all_blocked, everything = whole["size"], whole["blocked"] or 0, whole["n"] or 0
    weight = (F.log((F.col("blocked") + 1) / F.lit(float(all_blocked + size)))
              - F.log((F.col("n") - F.col("blocked") + 1) / F.lit(float(everything - all_blocked + size))))
    weights = (split.select("name", F.explode("words").alias("word"))
               .join(counts.select("word", weight.alias("weight")), "word").groupBy("name").agg(F.sum("weight").alias("weight")))
    scores = (named.select("names", "name", "rule_verdict").join(weights, "name")
              .groupBy("names", "rule_verdict").agg(F.sum("weight").alias("weight"))
              .groupBy("names").agg(F.first("weight").alias("weight")))
    # Rounded, so that the order of the sums does not decide a tie.
    judged = urls.join(scores, "names", "left").withColumn("score", F.round(start + F.coalesce("weight", F.lit(0.0)), 9))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "rule_verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
