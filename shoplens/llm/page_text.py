"""Main text of web pages, by structure and by comparison with the nearest page.

A page is parsed into text lines, one for each block element. Menus, headers,
footers, sidebars, notices, adverts, forms, comments, scripts and styles are
left out. Template text that no markup tells is found by comparison: pages of a host are
ordered by URL path, and each is aligned with the next one (the last of a host
with the one before) by longest common subsequence. Where no article is
marked, shared lines go.

An element that is named like a menu or sidebar may still wrap the article, and
a form may wrap the whole page. Such an article is used when the page has no
other, and a form's text stays when it is most of the page.

Pages also share real passages, and inside a marked article those belong to
the text. There a shared line only goes if nearly all pages of the host share
it with their neighbour, as they do an invitation to subscribe.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import stored
from shoplens.operators.ranking import global_rank

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = set("aside button dialog footer head iframe menu nav noscript object script select style svg template "
               "textarea title".split())
ARTICLE = {"article", "main"}
# Whole names in a class that mark adverts, notices, comments and menus; these are no part of an article either.
PARTS = r"(?:[_-](?:area|bar|block|box|container|inner|items?|links?|list|section|slot|text|unit|wrapper))*"
INSERTS = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|cookie-(?:banner|consent|notice)|newsletter|notices?|popup|subscribe|"
    r"comments?|disqus|replies|breadcrumbs?|menu|nav|navbar|navigation|nav-menu|toolbar)" + PARTS, re.IGNORECASE)
# Whole names in a class, id or role that mark what surrounds the text. They may also name a wrapper of the article.
AROUND = re.compile(
    r"(?:banner|byline-share|complementary|contentinfo|footer|masthead|related|search|share|share-buttons|sharing|sidebar|"
    r"social|widget)" + PARTS, re.IGNORECASE)
OTHERS = re.compile(r"(?:comments?|disqus|replies|related)" + PARTS, re.IGNORECASE)  # hold articles other than the page's
SHOWN, WRAPS, HIDES = range(3)  # an element's text: taken, taken only from an article inside, left out
TEMPLATE_SHARE = 0.8  # of a host's articles that share a template line with their neighbour
LEAST_ARTICLES = 8  # of a host; fewer don't tell a template line from a passage that they share
SPACE = re.compile(r"\s+")
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)([^?#]*)"  # host and path


class PageParser(HTMLParser):
    """Collects (line, is it in an article, does it lie in a form or in a wrapper named like a menu) for each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int]] = []  # tags and what becomes of their text
        self.count: Counter[str] = Counter()
        self.hidden = [0, 0, 0]  # open elements of each sort

    def in_article(self) -> bool:
        return any(self.count[tag] for tag in ARTICLE)

    def end_block(self) -> None:
        if line := SPACE.sub(" ", "".join(self.text)).strip():
            inside = self.in_article()
            self.lines.append((line, inside, bool(self.hidden[WRAPS] if inside else self.count["form"])))
        self.text = []

    def left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        inside = self.in_article()
        if tag in LEFT_OUT or tag == "header" and not self.count["article"] or tag == "form" and inside:
            return HIDES
        if tag in ARTICLE or tag in ("html", "body"):
            return SHOWN
        names = [x for name, value in attributes if value and name in (("class",) if inside else ("class", "id", "role"))
                 for x in value.split()]
        if inside:
            return HIDES if any(INSERTS.fullmatch(x) for x in names) else SHOWN
        if any(OTHERS.fullmatch(x) for x in names):
            return HIDES
        return WRAPS if any(INSERTS.fullmatch(x) or AROUND.fullmatch(x) for x in names) else SHOWN

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.leave(1)
        hides = self.left_out(tag, attributes)
        self.open.append((tag, hides))
        self.count[tag] += 1
        self.hidden[hides] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # HTML ignores the slash; only void elements have no end

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.count[tag]:
            at = next(i for i in range(1, len(self.open) + 1) if self.open[-i][0] == tag)
            self.leave(at)

    def finish(self) -> None:
        """Take in what follows the last complete tag."""
        super().close()
        self.end_block()

    def leave(self, tags: int) -> None:
        for _ in range(tags):
            tag, hides = self.open.pop()
            self.count[tag] -= 1
            self.hidden[hides] -= 1

    def handle_data(self, data: str) -> None:
        if not self.hidden[HIDES] and (not self.hidden[WRAPS] or self.in_article()):
            self.text.append(data)


def page_lines(html: str) -> tuple[list[str], bool]:
    """The text lines of a page, and whether they come from a marked article."""
    parser = PageParser()
    parser.feed(html)
    parser.finish()
    article = [(line, wrapped) for line, inside, wrapped in parser.lines if inside]
    if article:
        return [line for line, wrapped in article if not wrapped] or [line for line, _ in article], True
    free = [line for line, _, in_form in parser.lines if not in_form]
    wrapped = 2 * sum(map(len, free)) < sum(len(line) for line, *_ in parser.lines)
    return [line for line, *_ in parser.lines] if wrapped else free, False


def shared_lines(own: np.ndarray, other: np.ndarray) -> list[int]:
    """Positions in ``own`` of a longest common subsequence of two lists of line hashes.

    Common lines at both ends are matched first. What lies between is aligned
    with the bits of one integer standing for all positions, in n * m / 64
    steps, and traced back by the rows kept.
    """
    start, n, m = 0, len(own), len(other)
    while start < min(n, m) and own[start] == other[start]:
        start += 1
    end = 0
    while end < min(n, m) - start and own[n - 1 - end] == other[m - 1 - end]:
        end += 1
    ends = [*range(start), *range(n - end, n)]
    inner, against = own[start:n - end].tolist(), other[start:m - end].tolist()
    usable = set(inner) & set(against)
    places = [i for i, x in enumerate(inner) if x in usable]
    inner, against = [inner[i] for i in places], [x for x in against if x in usable]
    where: dict[int, int] = {}
    for i, x in enumerate(inner):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(inner)) - 1
    row, rows = full, []
    for x in against:  # a cleared bit i: the common length grows at inner[i]
        both = row & where[x]
        row = (row + both | row - both) & full
        rows.append(row)
    found, i = [], len(inner) - 1
    for j in range(len(against) - 1, -1, -1):
        while i >= 0 and rows[j] >> i & 1:
            i -= 1
        if i < 0:
            break
        if j == 0 or rows[j - 1] >> i & 1:  # the length grows here only since line j
            found.append(start + places[i])
            i -= 1
    return sorted([*ends, *found])


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null or empty page has an
    empty text. A page without a usable URL is compared with none. Repeated
    rows each give a row: equal unmarked pages with the same URL are compared
    with the next different URL, not with each other. An empty table gives no
    rows; other columns are ignored.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [page_lines(html) for html in batch.html]
            yield pd.DataFrame({"page_id": batch.page_id.astype("Int64"), "url": batch.url,
                                "lines": [x[0] for x in parsed], "marked": [x[1] or not x[0] for x in parsed]})

    lines = stored(pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
                   .mapInPandas(parse, "page_id bigint, url string, lines array<string>, marked boolean"), "page-lines")
    result = without_host_lines(lines.where("marked"))
    unmarked = lines.where("not marked")
    return result if unmarked.isEmpty() else result.unionByName(without_template(unmarked))


def placed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with host (null without a usable URL), path and the hashes of their lines."""
    host, path = (F.regexp_extract("url", ADDRESS, group) for group in (1, 2))
    return pages.withColumns({"host": F.nullif(F.lower(host), F.lit("")), "path": path,
                              "hashes": F.transform("lines", lambda x: F.xxhash64(x))})


def with_nearest(pages: DataFrame, order: list[str]) -> DataFrame:
    """``pages`` with near, the hashes of the next page of the host, or of the one before for its last; ``order`` is total."""
    # Places in the order of all URLs, so a host with many pages is spread over tasks.
    ranked = global_rank(pages, [F.col(x) for x in order])
    other = ranked.select(F.col("host").alias("h"), F.col("rank").alias("r"), F.col("hashes").alias("near"))
    after = ranked.join(other, (F.col("rank") + 1 == F.col("r")) & (F.col("host") == F.col("h")), "left").drop("h", "r")
    last = after.where("near is null").drop("near").join(
        other, (F.col("rank") - 1 == F.col("r")) & (F.col("host") == F.col("h")), "left").drop("h", "r")
    return after.where("near is not null").unionByName(last)


def host_lines(articles: DataFrame) -> DataFrame:
    """host and template, the hashes of the lines that nearly all articles of the host share with their neighbour.

    Copies of an article count once, and an article that shares most of its
    lines with its neighbour is an edited copy, which tells nothing.
    """
    texts = articles.where("host is not null").groupBy("host", F.xxhash64("hashes").alias("text_key")).agg(
        F.min("path").alias("path"), F.any_value("hashes").alias("hashes"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared_lines(own, near) for own, near in zip(batch.hashes, batch.near)]
            yield pd.DataFrame({"host": batch.host, "shared": [
                np.unique(own[same]) if 2 * len(same) <= len(own) else own[:0] for own, same in zip(batch.hashes, found)]})

    shared = with_nearest(texts, ["host", "path", "text_key"]).where("near is not null").select(
        "host", "hashes", "near").mapInPandas(compare, "host string, shared array<bigint>")
    counts = shared.select("host", F.explode("shared").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    sizes = texts.groupBy("host").agg(F.count("*").alias("n_articles")).where(F.col("n_articles") >= LEAST_ARTICLES)
    return counts.join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("n_articles")).groupBy("host").agg(
        F.collect_list("line").alias("template"))


def without_host_lines(articles: DataFrame) -> DataFrame:
    """page_id, url and text of marked articles, without the template lines of their host."""
    placed = placed_pages(articles)
    template = stored(host_lines(placed.select("host", "path", "hashes")), "template-lines")
    own = F.filter("lines", lambda x: ~F.array_contains("template", F.xxhash64(x)))
    lines = F.when(F.col("template").isNull(), F.col("lines")).otherwise(own)
    return placed.join(template, "host", "left").select("page_id", "url", F.array_join(lines, "\n\n").alias("text"))


def without_template(pages: DataFrame) -> DataFrame:
    """Drop the lines that a page shares with the nearest URL of its host."""
    placed = placed_pages(pages)
    urls = placed.where("host is not null").groupBy("host", "path").agg(F.min(F.struct("page_id", "hashes")).alias("page"))
    near = with_nearest(urls.select("host", "path", F.col("page.hashes").alias("hashes")), ["host", "path"]).select(
        "host", "path", "near")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for lines, own, near in zip(batch.lines, batch.hashes, batch.near):
                shared = set() if near is None else set(shared_lines(own, near))
                texts.append("\n\n".join(line for i, line in enumerate(lines) if i not in shared))
            yield pd.DataFrame({"page_id": batch.page_id.astype("Int64"), "url": batch.url, "text": texts})

    return placed.join(near, ["host", "path"], "left").select("page_id", "url", "lines", "hashes", "near").mapInPandas(
        compare, "page_id bigint, url string, text string")


def page_report(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract(pages).withColumn("n_chars", F.length("text").cast("bigint"))
