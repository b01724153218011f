"""Operators against brute-force versions, on small rows that include odd ones."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starmart.llm import (byte_bpe, decontamination, html_extraction, jaccard_join, language_id, quality_rules,
                          suffix_dedup, toxicity, url_filter, warc_fixity)


def _texts():
    """Invented texts: copies, near copies, shared passages, NULL, empty, ties and one long text."""
    rng = random.Random(7)
    words = [a + b for a in ("al", "be", "cor", "du", "é") for b in ("na", "ti", "so", "ß", "mur", "x")]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = make(120), make(15)
    near = base.split()
    near[60] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, make(80) + "\n" + passage), (7, passage + " " + make(90)),
            (8, "one two"), (9, "One  TWO"), (10, make(3000)), (11, " \n\t"), (12, "ab " * 200), (13, "#$ ½ 日本 🎉 x"), (13, "#$ ½ 日本 🎉 x")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in _texts()], "doc_id long, text string, lang string, source string, kept int")


def test_suffix_dedup_matches_brute_force(documents):
    texts = {i: (t or "").encode() for i, t in _texts()}
    low = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            low.setdefault(texts[i][k:k + 50], i)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(documents).collect()}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if low[text[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_suffix_ranks_sort_all_suffixes():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 4, 5, 8, 60):
        text = rng.integers(1, 4, size)
        order = np.argsort(suffix_dedup.suffix_ranks(text, 10**6))
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_jaccard_join_matches_brute_force(documents):
    sets = {}
    for i, text in _texts():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = jaccard_join.link_documents(documents).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(sets[i]), root[i]) for i, _ in _texts())


def test_decontamination_finds_long_and_short_items(spark):
    documents = spark.createDataFrame([(1, "A b c d e f g h i j k"), (2, None), (3, ""), (4, "É x q"), (5, "hello there")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b C d e f g h i j k l"), (2, "hello"), (3, "é x"), (4, None)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontamination.find_contamination(documents, items).collect()}
    assert got == {1: (11, 10, 1), 2: (0, 0, 0), 3: (0, 0, 0), 4: (3, 0, 0), 5: (2, 1, 1)}


def test_byte_bpe_equals_the_tokenizer_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = dict(_texts())
    for r in byte_bpe.encode_documents(documents, path, keep=True).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and r.decoded == text and r.n_tokens == len(r.ids)
    worker = byte_bpe.ByteBPE(byte_bpe.read_ranks(path))
    for text in ("a" * 3000, "ab" * 900 + "!" * 99, "x\x1c\x1d y ½² __a_ 3"):
        assert next(worker.encode_texts([text]))[0] == ",".join(map(str, library.encode_ordinary(text)))


def test_quality_counts_match_brute_force(documents):
    texts = dict(_texts())
    for r in quality_rules.judge_quality(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_quality_rules_reject_junk_in_small_sources(spark):
    # Made-up texts: each source has nine plain documents and one with a symbol after nearly every word.
    rng = random.Random(5)
    words = "tree river stone light cloud path meadow winter of the and under".split()
    make = lambda end: " ".join(rng.choice(words) + end for _ in range(60))
    rows = [(10 * s + i, make(" #" if i == 9 else ""), "en" if s % 2 else None, f"site{s}") for s in range(12) for i in range(10)]
    rows.append((200, make(" #"), "fr", "alone"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    junk = {r[0] for r in rows if "#" in r[1]}
    assert {r.doc_id for r in quality_rules.judge_quality(documents).where("not kept").collect()} == junk
    assert {r.doc_id for r in quality_rules.keep_good(documents).collect()} == {r[0] for r in rows} - junk
    assert quality_rules.judge_quality(documents.where("doc_id in (0, 11)")).where("kept").count() == 2


def test_toxicity_learns_from_document_labels(spark):
    # Made-up texts: documents are toxic if one of their sentences has the word "grubble".
    rng = random.Random(1)
    rows = []
    for i in range(400):
        sentences = [" ".join(rng.choice("tree river stone light cloud path".split()) for _ in range(6)) for _ in range(4)]
        if i % 4 == 0:
            sentences[rng.randrange(4)] += " grubble"
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.where("doc_id < 200"), data.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(data, model).collect()}
    assert sum((scores[i] >= toxicity.TOXIC_FROM) == bool(toxic) for i, _, toxic in rows[200:]) >= 196
    assert all("grubble" in r.sentence for r in toxicity.toxic_sentences(data, model).collect())
    assert toxicity.score_toxicity(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score == 0


def test_language_profiles(spark):
    rows = [(i, "the river and the stone with that light" if i % 2 else "der Fluss und das Licht nicht ohne Stein", "en" if i % 2 else "de") for i in range(40)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "that stone"), (2, "ohne das Licht"), (3, None), (4, "12 ½ !")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.identify_language(asked, profiles).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert language_id.identify_language(asked, {}).where("lang_pred <> 'und'").count() == 0


def test_url_rules_and_segmentation(spark):
    urls = ["http://A.com/x", "https://www.example.com/en/1", "https://shop.example.com/en/1", "x.net/es/", None, "http://b.net/es/?q", "http://com"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["com/", "www.example.com/en/", "example.com/en/", None, None, "net/es/", None]
    assert all(r.verdict in ("allow", "block") for r in got) and got[3].host == "" and got[0].host == "a.com"
    assert url_filter.segment("cheappills", {"cheap": 2.0, "pills": 2.0}, 12.0) == ["cheap", "pills"]


def test_url_filter_splits_concatenated_hosts(spark):
    # Made-up sites: the rules decide the hyphenated names, and the page texts have their words.
    html = "<p class=cheappills>cheap pills and more pills, cheap</p><p>a green garden, the garden is green</p>"
    urls = ["http://cheap-pills.net/es/", "http://green-garden.com/"] * 5 + ["http://cheappills.org/", "http://greengarden.org/"]
    pages = spark.createDataFrame([(i, url, html) for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert (got["cheappills.org"], got["greengarden.org"]) == ("block", "allow")


def test_html_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='post'><h1>A &amp; B</h1><p>one <b>two</b><br>x<p>three"
            "</div><div class=comments><p>no</p></div><footer>f</footer></body>")
    pages = spark.createDataFrame([(1, "http://a/1", page), (2, "http://a/2", None), (3, None, "")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in html_extraction.extract_text(pages).collect()} == {1: ("A & B\none two x\nthree", 21), 2: ("", 0), 3: ("", 0)}


def test_html_leaves_out_texts_that_all_pages_share(spark):
    # Made-up pages of plain div elements; the second host has one page, twice.
    page = "<body><div class=topbar>My site</div><div class=x><a>Start</a></div><div class=story><p>Story {0}<p>More of {0}</div><div class=y>All rights</div>"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(4)] + [(i, f"http://b/{i}", page.format("b")) for i in (8, 9)]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nMore of {i}" for i in range(4)} | {i: "My site\nStart\nStory b\nMore of b\nAll rights" for i in (8, 9)}


def test_fixity_audit_locates_damage(spark):
    good = spark.range(3000).select((F.col("id") % 2).alias("file"), (F.col("id") * 700).alias("offset"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    bad = good.where("offset <> 7000").withColumn("digest", F.when(F.col("offset") == 700 * 2001, "damaged").otherwise(F.col("digest")))
    bad = bad.unionByName(spark.createDataFrame([(5, 0, "new")], "file long, offset long, digest string"))
    assert sorted((r.offset, r.damage) for r in warc_fixity.audit_replicas(good, bad).collect()) == [(0, "surplus"), (7000, "missing"), (1400700, "changed")]
    assert warc_fixity.audit_replicas(good, good).count() == 0


def test_empty_tables(documents):
    none = documents.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    for result in (suffix_dedup.remove_repeats(none), jaccard_join.link_documents(none), quality_rules.judge_quality(none), byte_bpe.encode_documents(none, path)):
        assert result.count() == 0


def test_edits_of_one_text_are_not_all_compared(spark, monkeypatch):
    """Invented edits of one text, each with too many changed words to be a near duplicate of another."""
    rng = random.Random(11)
    text = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts = {}
    for i in range(120):
        words = list(text)
        for at in rng.sample(range(150), 16):
            words[at] = f"edit{i}x{at}"
        texts[i] = " ".join(words)
    texts[120] = " ".join(text)
    texts[121] = " ".join([*text[:75], "changed", *text[76:]])
    compared, plausible = [], jaccard_join._plausible
    monkeypatch.setattr(jaccard_join, "_plausible", lambda pairs, sketches: compared.append(pairs.count()) or plausible(pairs, sketches))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows).collect()}
    assert got == {i: min(i, 120) for i in texts}
    assert compared[1] < 1000, compared  # of 7,381 pairs
