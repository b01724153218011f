"""Main-text extraction with wrappers inferred from the pages of each host.

Pages of one host share a template.  Their block structure is written as a
token stream, in which adjacent repeats fold into repeated groups.  Streams of
the same host are aligned one after another: what all share stays, what only
some have becomes optional, and texts that differ are slots.  The result, a
union-free regular expression, is the host's wrapper; it tells which element
holds the article, also for pages whose own structure says little.

Everything in an ``article`` or ``main`` element is article, however many pages
share it.  Elsewhere, texts that stay the same from page to page belong to the
template, unless they stand in one element with texts that differ.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.url_filter import split_urls
from starmart.session import shared_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = frozenset("head nav footer aside form button select dialog menu".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: First or last parts of class names that tell about a page's layout, as in no-sidebar or comments-open.
LAYOUT = frozenset("no with without has hide open closed on off enabled disabled".split())
ARTICLE = frozenset("article main".split())
#: Elements that hold a piece of text rather than a part of the page.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figure figcaption hr".split())
#: Longest group of tokens that folds when it repeats; longer groups stay written out.
LONGEST_GROUP = 24


def _element(name: str, attributes: str) -> tuple[str, bool]:
    """An element's label in a path, and whether its names say that it surrounds articles."""
    words = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""
    around = False
    for word in words.split():
        parts = re.split(r"[^a-z]+", word)
        if name in ARTICLE:  # an article about comments is no comment
            around |= word in AROUND_NAMES
        elif name != "body" and parts[0] not in LAYOUT and parts[-1] not in LAYOUT:
            around |= bool(AROUND_NAMES.intersection(parts))
    return name + ("." + words if words else ""), around


def read_blocks(page: str, first_article: bool = False) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page outside menus, adverts and the like, each with the path of its elements.

    Names of elements never hide most of a page: if articles inside such
    elements have more text than the rest, the first one counts as article
    (``first_article``), whatever the names of what holds it."""
    stack: list[tuple[str, str, str]] = []  # name, label, and why it is left out: its element, its names, or not at all
    blocks, text, at = [], [], 0
    articles = hidden_text = 0

    def close_block() -> None:
        if text:
            if joined := " ".join(html.unescape("".join(text)).split()):
                blocks.append((tuple(label for name, label, _ in stack if name not in INLINE), joined))
            text.clear()

    for token in TOKEN.finditer(page):
        hidden = stack[-1][2] if stack else ""
        if token.start() > at and not hidden:
            text.append(page[at:token.start()])
        elif hidden == "names" and any(s[0] in ARTICLE for s in stack):
            hidden_text += token.start() - at
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if name in VOID:
            continue
        if name in CLOSES_ITSELF or token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if not token[2] and stack[depth][0] not in INLINE and stack[depth][0] not in CLOSES_ITSELF:
                    break
        if not token[2]:
            label, named = _element(name, token[4])
            inside = any(s[0] in ARTICLE for s in stack)
            left_out = stack[-1][2] if stack else ""
            if name in AROUND or name == "header" and not inside:
                left_out = "element"
            elif first_article and name in ARTICLE and not articles and left_out != "element":
                left_out = ""
            elif named:
                left_out = left_out or "names"
            articles += name in ARTICLE and not left_out
            stack.append((name, label, left_out))
    if at < len(page) and not (stack and stack[-1][2]):
        text.append(page[at:])
    close_block()
    if not first_article and hidden_text > sum(len(block) for _, block in blocks):
        return read_blocks(page, True)
    return blocks


def fold(tokens: list) -> list:
    """Replace adjacent repeats of a group of tokens by one repeated group, ``["+", group]``."""
    out: list = []
    for token in tokens:
        out.append(token)
        changed = True
        while changed:
            changed = False
            for size in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
                last = out[-size:]
                before = out[-size - 1]
                if before == ["+", last]:
                    del out[-size:]
                elif out[-2 * size:-size] == last and len(out) >= 2 * size:
                    out[-2 * size:] = [last[0] if size == 1 and last[0][0] == "+" else ["+", last]]
                else:
                    continue
                changed = size > 1 or out[-1] != token
                break
    return out


def align(wrapper: list, other: list) -> list:
    """The wrapper that fits both: shared items stay, all others become optional, ``["?", item]``."""
    left, right = [json.dumps(x) for x in wrapper], [json.dumps(x) for x in other]
    optional = lambda items: [x if x[0] == "?" else ["?", x] for x in items]
    joined: list = []
    for kind, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        joined += wrapper[a:b] if kind == "equal" else optional(wrapper[a:b]) + optional(other[c:d])
    return fold(joined)


def slots(wrapper: list) -> Iterator[tuple[str, ...]]:
    """The element paths of all text slots in a wrapper."""
    for item in wrapper:
        if item[0] == "#":
            yield tuple(item[1])
        elif item[0] == "+":
            yield from slots(item[1])
        else:
            yield from slots([item[1]])


def article_path(wrapper: list) -> tuple[str, ...]:
    """The element that holds the article: the first ``article`` or ``main``, else what all text slots share."""
    paths = list(slots(wrapper))
    for name in ("article", "main"):
        for path in paths:
            for depth, label in enumerate(path):
                if label.split(".")[0] == name or name == "main" and label.endswith(".main"):
                    return path[:depth + 1]
    common = paths[0] if paths else ()
    for path in paths:
        same = [a == b for a, b in zip(common, path)]
        common = common[:same.index(False) if False in same else len(same)]
    return _holder(common)


def _holder(path: tuple[str, ...]) -> tuple[str, ...]:
    """The element that holds a text with others around it."""
    while path and path[-1].split(".")[0] in TEXT_ELEMENTS:
        path = path[:-1]
    return path


def _is_article(path: tuple[str, ...]) -> bool:
    return bool(path) and (path[-1].split(".")[0] in ARTICLE or path[-1].endswith(".main"))


def _without_template(blocks: list[tuple[tuple[str, ...], str]], template: Collection[str]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks without those of the template that stand in no element with a text of the page's own."""
    constant = set(template)
    own = {_holder(path) for path, text in blocks if _mark(path, text) not in constant}
    whole = {path for path in own if path and path[-1].split(".")[0] not in ("html", "body")}
    near = lambda path: _holder(path) in own or any(path[:k] in whole for k in range(1, len(path)))
    return [block for block in blocks if not own or _mark(*block) not in constant or near(block[0])]


def _stream(paths: list[tuple[str, ...]]) -> list:
    return fold([["#", list(path)] for path in paths])


def _mark(path: tuple[str, ...], text: str) -> str:
    """A text in its place, as a hash and the path."""
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest() + json.dumps(path)


def template_texts(outlines: DataFrame) -> DataFrame:
    """(host, template) from the distinct (host, marks): the marks of each host's constant texts.

    A text is constant if all pages with its path have it, and these are more
    than half of the host's pages.  Copies of a page count once, so a host
    with one page has no constant texts.
    """
    pages = outlines.where("size(marks) > 0")
    total = pages.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1")
    texts = pages.select("host", F.explode(F.array_distinct("marks")).alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("n"))
    paths = (pages.select("host", F.explode(F.array_distinct(F.transform("marks", lambda m: F.substring(m, 17, 1 << 30)))).alias("path"))
             .groupBy("host", "path").agg(F.count("*").alias("at_path")))
    return (texts.withColumn("path", F.substring("mark", 17, 1 << 30)).join(total, "host").where("2 * n > pages")
            .join(paths, ["host", "path"]).where("n = at_path").groupBy("host").agg(F.collect_list("mark").alias("template")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, article, template) of each host in (host, html).

    ``article`` is the path of the element that holds its articles, and
    ``template`` has the marks of the texts that its pages share.

    Equal streams are counted once, and each host's are aligned in 16 parts
    before the parts are, so a host with most of the pages is no large group.
    """
    def differing(marks: pd.Series, templates: pd.Series) -> pd.Series:
        rows = []
        for page, template in zip(marks, templates):
            constant = set() if template is None else set(template)
            rows.append(json.dumps(_stream([json.loads(m[16:]) for m in page if m not in constant])))
        return pd.Series(rows, dtype=object)

    outline = F.pandas_udf(lambda texts: texts.map(lambda t: [_mark(*block) for block in read_blocks(t or "")]), "array<string>")
    outlines = pages.select("host", outline("html").alias("marks")).distinct().checkpoint()
    templates = template_texts(outlines).checkpoint()
    streams = (outlines.join(templates, "host", "left")
               .select("host", F.pandas_udf(differing, "string")("marks", "template").alias("stream"))
               .groupBy("host", "stream").agg(F.count("*").alias("n")))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values(["n", "stream"], ascending=[False, True])
        wrapper = json.loads(ordered["stream"].iloc[0])
        for other in ordered["stream"].iloc[1:]:
            wrapper = align(wrapper, json.loads(other))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "stream": [json.dumps(wrapper)], "n": [rows["n"].sum()]})

    kind = "host string, stream string, n long"
    parts = streams.groupBy("host", F.pmod(F.xxhash64("stream"), F.lit(16))).applyInPandas(lambda _, rows: join(rows), kind)
    path = F.pandas_udf(lambda wrappers: wrappers.map(lambda w: json.dumps(article_path(json.loads(w)))), "string")
    articles = parts.groupBy("host").applyInPandas(join, kind).select("host", path("stream").alias("article"))
    return articles.join(templates, "host", "left")


def main_text(page: str | None, article: str | None, template: Collection[str] | None = None) -> str:
    """The main text of a page, given its host's article element and template."""
    return choose_text(read_blocks(page or ""), article, template)


def choose_text(blocks: list[tuple[tuple[str, ...], str]], article: str | None, template: Collection[str] | None) -> str:
    """The blocks inside the host's article element, or inside the page's own if it lacks that element.

    Texts of the host's template are left out, but for those in an article element.
    """
    rest = _without_template(blocks, template) if template is not None and len(template) else blocks
    for path in (tuple(json.loads(article)) if article else (), article_path(_stream([path for path, _ in rest]))):
        found = [text for at, text in (blocks if _is_article(path) else rest) if at[:len(path)] == path]
        if path and found:
            return "\n".join(found)
    return "\n".join(text for _, text in rest)


def pack_blocks(page: str | None) -> str:
    """The blocks of a page as text, each path once."""
    places: dict[tuple[str, ...], int] = {}
    blocks = [(places.setdefault(path, len(places)), text) for path, text in read_blocks(page or "")]
    return json.dumps([list(places), blocks], ensure_ascii=False)


def _choose_packed(packed: str, article: str | None, template: Collection[str] | None) -> str:
    paths, blocks = json.loads(packed)
    paths = [tuple(path) for path in paths]
    return choose_text([(paths[place], text) for place, text in blocks], article, template)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of (page_id, url, html).

    NULL or empty pages, and pages of menus only, have an empty text; pages
    without a host share one wrapper; repeated rows are kept.
    """
    shared_dir(pages.sparkSession)
    located = split_urls(pages.select("page_id", "url", "html"))
    wrappers = infer_wrappers(located)
    pack = F.pandas_udf(lambda page: page.map(pack_blocks), "string")
    text = F.pandas_udf(lambda *columns: pd.Series(map(_choose_packed, *columns), dtype=object), "string")
    packed = located.select("page_id", "url", "host", pack("html").alias("blocks"))  # so the join moves texts, not markup
    return (packed.join(wrappers, "host", "left").select("page_id", "url", text("blocks", "article", "template").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
