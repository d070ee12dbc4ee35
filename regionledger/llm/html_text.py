"""Main text of web pages, by a vote of each host's pages on where their articles lie.

Pages of a host share a template. Every page scores its containers by the text
they hold, directly or in others, the scores are added up per host and generalised
path of tags and classes, and each page's text is then read from the path that won.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionledger.llm.common import share_package
from regionledger.sources.tables import read_table

#: Comments, elements whose content is no text, tags and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|object)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end when one of the same kind begins, or their container ends.
ENDED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}
ARTICLES = {"article", "main"}
#: Elements whose own classes never make them a part beside the article: these tell how the page is laid out.
WHOLE = {"html", "body"} | ARTICLES


def named(words: str) -> re.Pattern:
    """Finds a class, id or role that is one of the words or begins with it, as in ``nav-links`` or ``site-footer``.

    Names such as ``has-sidebar`` or ``comments-open`` describe what is around, so they are not found.
    """
    before, state = r"(?:^|\s)(?:(?:site|top|main|global|bottom)[_-])?", r"[_-](?:open|closed|enabled|disabled)(?:$|\s)"
    return re.compile(rf"{before}(?:{words})(?!{state})(?:$|[\s_-])", re.I)


#: Elements, and names in classes, ids and roles, of what is not part of an article.
ASIDE = set("aside button dialog footer form head menu nav".split())
ASIDE_NAMES = named(
    r"ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|search|share|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar"
)
#: Outside an article, these hold the page's own title and menus.
HEADERS = named("banner|header|masthead")


#: What a container without text of its own gets of the text in others: a little less than all, so that wrappers lose to
#: the one container they wrap, but win if the article has parts in several. The body has the site's own parts, too.
SHARE, BODY_SHARE = 0.97, 0.85


def container_points(containers: list[list]) -> Counter:
    """Points per path from (path, place of the container around it, points of its own text, share), outer ones first.

    One with text of its own, such as a title or an introduction, gets all that is inside it, as that text would be
    lost otherwise. Text that is all links has no points, but its container can still be chosen.
    """
    scores: Counter = Counter()
    inside = [0.0] * len(containers)
    for place in range(len(containers) - 1, -1, -1):
        path, around, own, share = containers[place]
        points = (own or 0) + inside[place] * (1 if own else share)
        if points or own is not None:
            scores[path] += round(points)
        if around is not None:
            inside[around] += points
    return scores


def read_page(page: str, wanted: int | None = None) -> tuple[Counter, str]:
    """(scores, text) of a page: points per container path, and the text of the containers with the path wanted.

    A path is a number made from the tags and classes down to the container, with digits taken out.
    """
    containers = [[0, None, None, BODY_SHARE]]
    blocks, buffer = [], []
    linked = 0
    stack = [("", 0, 0, False, False, wanted == 0)]  # tag, path, container's place, in article, left out, wanted

    def close_block() -> None:
        nonlocal linked
        if buffer:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text:
                container = containers[stack[-1][2]]
                container[2] = (container[2] or 0) + max(len(text) - 2 * linked, 0)
                if stack[-1][5]:
                    blocks.append(text)
            buffer.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at and not stack[-1][4]:
            buffer.append(page[at : found.start()])
            if any(level[0] == "a" for level in stack[-3:]):
                linked += found.start() - at
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag in ("br", "td", "th"):
            buffer.append(" ")
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if stack[depth][0] in BLOCKS and tag not in BLOCKS:
                    break
            continue
        if tag in VOID:
            continue
        if tag == "body":
            del stack[1:]
        elif tag in BLOCKS or tag in ENDED_BY_NEXT:
            enders = ENDED_BY_NEXT.get(tag, "p").split()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in enders:
                    del stack[depth:]
                    break
                if stack[depth][0] in BLOCKS:
                    break
        _, path, container, in_article, left_out, inside = stack[-1]
        names = " ".join(
            (double or single or bare) for _, double, single, bare in ATTRIBUTE.findall(found["attributes"])
        )
        path = crc32(f"{tag}.{re.sub(r'[0-9]+', '', names)}".encode("utf-8", "replace"), path)
        if tag in WHOLE:
            names = ""
        left_out |= tag in ASIDE or bool(names and ASIDE_NAMES.search(names))
        left_out |= not in_article and (tag == "header" or bool(names and HEADERS.search(names)))
        if tag in BLOCKS and tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and not in_article:
            # an article is whole, so what is around it gets nothing of it
            around = None if tag in ARTICLES else container
            containers.append([path, around, None, BODY_SHARE if tag in ("html", "body") else SHARE])
            container = len(containers) - 1
        in_article |= tag in ARTICLES
        stack.append((tag, path, container, in_article, left_out, inside or path == wanted))
    if not stack[-1][4]:
        buffer.append(page[at:])
    close_block()
    return container_points(containers), "\n".join(blocks)


#: Parts that a host's pages are dealt into to meet its path, so that a host with many pages isn't one task's work.
HOST_PARTS = 64


def best(scores: Counter) -> int | None:
    return max(scores, key=lambda path: (scores[path], -path), default=None)


def container_scores(page: Column) -> Column:
    """(path, score) of each container that holds text; none for a null page."""

    @F.arrow_udf("array<struct<path:bigint,score:bigint>>")
    def scored(pages: pa.Array) -> pa.Array:
        rows = ([{"path": p, "score": n} for p, n in read_page(page.as_py() or "")[0].items()] for page in pages)
        return pa.array(rows, pa.list_(pa.struct([("path", pa.int64()), ("score", pa.int64())])))

    return scored(page)


def text_at(page: Column, path: Column) -> Column:
    """Text of the page's containers with this path, or of its own best one if it has no text there."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        def text(page: str, wanted: int | None) -> str:
            scores, found = read_page(page, wanted)
            return found or read_page(page, best(scores))[1] if scores else ""

        for pages, paths in batches:
            yield pa.array([text(p.as_py() or "", w.as_py()) for p, w in zip(pages, paths, strict=True)], pa.string())

    return texts(page, path)


def extract(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the main text, to pages with a url and a column of html.

    Blocks are separated by a line break, and white space inside them is a single space. Pages without a host in
    their url vote together. A null or empty page, or one without an article, has an empty text.
    """
    share_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("_host"), F.explode(container_scores(F.col(page))).alias("vote"))
    counted = votes.groupBy("_host", "vote.path").agg(F.sum("vote.score").alias("score"))
    winners = counted.groupBy("_host").agg(F.max(F.struct("score", (-F.col("path")).alias("first"))).alias("winner"))
    part = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("_part")
    winners = winners.select("_host", (-F.col("winner.first")).alias("_path"), part)
    placed = pages.withColumns({"_host": host, "_part": F.monotonically_increasing_id() % HOST_PARTS})
    placed = placed.join(winners, ["_host", "_part"], "left")
    return placed.withColumn("text", text_at(F.col(page), F.col("_path"))).drop("_host", "_part", "_path")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
