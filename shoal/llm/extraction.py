"""Main text of web pages, by a style tree of each host.

The pages of a host are merged into one tree of presentation styles: a node is a chain of tags
with their classes. Each node keeps how evenly its contents repeat over the host's pages; copies of
a page count once. Contents that come back on page after page have a high entropy over pages, and
so a low importance; what is particular to one page has a high one. Contents of low importance are
cut from every page, and what is particular to a page stays, also where it shares their style.
Markup that names a part has a say too: menus and adverts are left out, and contents of an article
are more important than others.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.operators.joins import checked_broadcast

#: Contents below this importance are cut.
LEAST_IMPORTANCE = 0.35
#: Pages without any repetition that every host is taken to have besides its own, so that a few
#: pages that agree by chance weigh little.
PRIOR_PAGES = 8
#: How much the importance of its whole style counts for a repeated content.
STYLE_SHARE = 0.25
#: What being in an article adds to the importance of a content.
ARTICLE_BONUS = 0.2

#: Markup. A tag that never ends stops at the next one, so that broken pages take linear time.
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?:(?!<!\[CDATA\[).)*?\]\]>|<[!?][^<>]*+>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math|select|title)\b[^>]*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_FURNITURE_TAGS = frozenset("nav footer aside form header head button dialog menu".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices "
    "popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe "
    "teaser teasers toolbar widget".split())
#: What names an advert inside a line of text; other names there often mean something else.
_ADVERTS = frozenset("ad ads advert adverts advertisement promo sponsor sponsored".split())
#: A start tag of these ends an open paragraph; list items and cells end their own kind.
_ENDS_SAME = frozenset("li dt dd tr td th option".split())
#: Words before a furniture word that tell of the layout around it, as in ``no-sidebar``.
_LAYOUT = frozenset("has hide no show with without".split())


def blocks(page: str | None) -> list[tuple[str, str | None, str]]:
    """Blocks of text in page order: style path, what its markup names it (``article``,
    ``furniture`` or None), and the text with white space folded. A form around the whole text
    of a page names nothing."""
    found = list(_named_blocks(page))
    around = set.intersection(*(set(names) for _, names, _ in found)) if found else set()
    return [(path, _named([n for n in names if not (n in around and n.startswith("form "))]), text)
            for path, names, text in found]


def _named_blocks(page: str | None) -> Iterator[tuple[str, list[str], str]]:
    """Style path, the names given by the elements around it from the outermost on, and text."""
    open_tags: list[tuple[str, str, str | None]] = []  # tag, style, name given
    held: list[str] = []
    advert: list = []  # of an advert inside a line: its tag, how deep it is nested, and where it starts
    position = 0
    page = page or ""

    def flush() -> Iterator[tuple[str, list[str], str]]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        advert.clear()
        if text:
            yield "/".join(s for _, s, _ in open_tags), [n for _, _, n in open_tags if n], text

    for piece in _PIECES.finditer(page):
        held.append(page[position:piece.start()])
        position = piece.end()
        tag = (piece["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if advert and tag == advert[0]:
                advert[1] += -1 if piece["close"] else 1
                if not advert[1]:
                    held[advert[2]:] = [" "]
                    advert.clear()
            elif not advert and not piece["close"] and not _ADVERTS.isdisjoint(
                    re.split(r"[^a-z]+", _names_in(piece["attributes"]))):
                advert += [tag, 1, len(held)]
            continue
        if tag == "br":
            held.append(" ")
            continue
        yield from flush()
        if tag in _EMPTY:
            continue
        if piece["close"]:
            if any(t == tag for t, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            continue
        if open_tags and (open_tags[-1][0] == "p" or tag == open_tags[-1][0] in _ENDS_SAME):
            open_tags.pop()
        words = _names_in(piece["attributes"])
        open_tags.append((tag, f"{tag}.{'.'.join(sorted(words.split()))}" if words else tag,
                          f"form {position}" if tag == "form" else _name_of(tag, words)))
    held.append(page[position:])
    yield from flush()


def _names_in(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if attributes else ""


def _name_of(tag: str, words: str) -> str | None:
    if tag in ("html", "body"):
        return None
    parts = [re.split(r"[^a-z]+", word) for word in words.split()]
    if tag in _ARTICLE:  # its classes also list topics, so only their first words count
        return "article" if _FURNITURE_NAMES.isdisjoint(p[0] for p in parts) else "furniture"
    if tag in _FURNITURE_TAGS or any(word in _FURNITURE_NAMES and before not in _LAYOUT
                                     for p in parts for before, word in zip(["", *p], p)):
        return tag if tag == "header" else "furniture"
    return None


def _named(names: list[str]) -> str | None:
    """The innermost name counts; the header of an article belongs to it."""
    inner = next((n for n in reversed(names) if n != "header"), None)
    return "article" if inner == "article" else "furniture" if names else None


def main_text(page: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Blocks of the main text, joined by line breaks: what is neither furniture nor an unimportant
    content. If articles hold at least half of that, it is only what they hold."""
    kept = [(name, text) for path, name, text in blocks(page)
            if name != "furniture" and number(path, text) not in unimportant]
    marked = [text for name, text in kept if name == "article"]
    if 2 * sum(map(len, marked)) >= sum(len(text) for _, text in kept):
        return "\n".join(marked)
    return "\n".join(text for _, text in kept)


def number(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts)) - (1 << 63)


def style_tree(pages: DataFrame) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, ``html``): the numbers of its ``unimportant`` contents.

    The importance of a content is one minus its entropy over the pages that hold it, relative to
    all different pages of the host. If it is on several pages, the importance of its style, the
    mean over the style's contents by how often they occur, can lower it. Being in an article
    raises it.
    """

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                held = {number(path, text): (number(path), name == "article")
                        for path, name, text in blocks(page) if name != "furniture"}
                rows.append((host, number(*map(str, sorted(held))),
                             [(content, *style) for content, style in held.items()]))
            yield pd.DataFrame(rows, columns=["host", "page", "held"])

    different = staged(
        pages.mapInPandas(contents, "host string, page long, "
                          "held array<struct<content: long, style: long, marked: boolean>>")
        .groupBy("host", "page").agg(F.first("held").alias("held")), "page-contents")
    counts = (different.select("host", F.inline("held"))
              .groupBy("host", "style", "content", "marked").agg(F.count("*").alias("n")))
    totals = different.groupBy("host").agg(F.count("*").alias("pages"))
    judged = staged(counts.join(totals, "host").withColumn(
        "own", 1 - F.log("n") / F.log(F.col("pages") + PRIOR_PAGES)), "importance")
    styles = judged.groupBy("host", "style").agg(
        (F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("whole"))
    own = F.col("own")
    importance = (F.least(own, (1 - STYLE_SHARE) * own + STYLE_SHARE * F.col("whole"))
                  + F.when(F.col("marked"), ARTICLE_BONUS).otherwise(0))
    return (judged.where("n > 1").join(styles, ["host", "style"])
            .where(importance < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.collect_set("content").alias("unimportant")))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Per row: its id and url, the main ``text`` and its length ``n_chars`` in code points.

    A null or empty page, and one without main text, gives an empty text. Pages without a url
    share one style tree.
    """
    host = F.coalesce(F.regexp_extract(pages[url_column], r"^[^/]*//([^/?#]*)", 1), F.lit(""))
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"),
                        host.alias("host"), pages[html_column].alias("html"))
    styles = checked_broadcast(staged(style_tree(rows.select("host", "html")), "style-trees"))

    @F.pandas_udf("string")
    def text(html: pd.Series, unimportant: pd.Series) -> pd.Series:
        none = frozenset()
        return pd.Series([main_text(page, none if cut is None else frozenset(cut))
                          for page, cut in zip(html, unimportant)], dtype="object")

    return (rows.join(styles, "host", "left")
            .withColumn("text", text("html", "unimportant"))
            .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text",
                    F.char_length("text").cast("long").alias("n_chars")))
