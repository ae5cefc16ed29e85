"""Main text of web pages.

Markup decides where it is plain: menus, footers, adverts and the like go, and a page that marks its
article consists of that article. What markup leaves in doubt is decided by nearest-URL differencing:
pages are sorted by URL path within each host, each page's lines are aligned with those of its
nearest neighbour by longest common subsequence, and shared lines go. In doubt are all lines of a
page that doesn't mark its article, and regions whose class only mentions a frame, as "has-sidebar"
or "social-history" do. Pages are compared with the nearest page that isn't a copy, as copies of an
article would delete each other.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import stored
from shelfcast.operators.rankings import global_rank

#: Two pages are copies if they share this much of the shorter one's text and of the longer one's.
#: A print version lacks the frame; a page with nothing but the frame isn't a copy.
COPIED_OF_SHORTER, COPIED_OF_LONGER = 0.95, 0.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|title|textarea|select)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)"""
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that frame a page.
_FRAME = frozenset("nav footer aside form head menu dialog iframe button".split())
_FRAME_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav\w*|breadcrumbs?|cookies?|consent|notices?|newsletter"
    r"|subscribe|popup|modal|comments?|share|social|related|complementary|contentinfo)"
)
#: A class, id or role that names a frame: such a word, or one with a place before or a part after it.
_FRAME_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|article|cookie|reader|user)[-_])?"
    + _FRAME_WORD
    + r"(?:[-_](?:area|banner|bar|block|box|buttons|container|links|list|posts|section|slot|thread|widget|wrapper))?",
    re.I,
)
_FRAME_MENTION = re.compile(rf"(?<![a-z]){_FRAME_WORD}(?![a-z])", re.I)
_COMMENTS = re.compile(r"(?<![a-z])comments?(?![a-z])", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ARTICLE = ("article", "main")


def frame_name(attributes: str) -> str | None:
    """The class, id or role that names a frame; empty if one only mentions a frame, None if none does."""
    if not _FRAME_MENTION.search(attributes):
        return None
    names = [name for found in _NAMES.findall(attributes) for name in "".join(found).split()]
    named = next((name for name in names if _FRAME_NAME.fullmatch(name)), None)
    return named or ("" if any(map(_FRAME_MENTION.search, names)) else None)


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """The lines of text outside a page's marked frame, and which of them surely are the article's.

    An article and the elements around it are never a frame, save for readers' comments, which may
    be marked as articles too, and for what an article itself holds in a frame.
    """
    marked: list[tuple[str, bool]] = []
    other: list[tuple[str, bool]] = []
    run: list[str] = []
    inside = dict.fromkeys(_ARTICLE, 0)
    frame, depth, at, comments = "", 0, 0, False
    doubt, doubt_depth = "", 0

    def close_line() -> None:
        line = " ".join("".join(run).split())
        run.clear()
        if line:
            within = any(inside.values())
            (marked if within else other).append((line, within and not doubt))

    for m in _MARKUP.finditer(page):
        if not frame and m.start() > at:
            run.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br" and not frame:
            run.append(" ")
        if not tag or tag in _VOID and tag != "hr":
            continue
        ends = bool(m["end"])
        if frame and tag in _ARTICLE and not ends and not comments and not inside["article"]:
            frame = ""  # it was never closed, or surrounds the article
        if frame:
            if frame == "p" and tag in _BLOCKS and not (ends and tag == "p"):
                frame = ""  # a block ends an open paragraph
            elif tag == frame:
                depth += -1 if ends else 1
                frame = frame if depth else ""
                continue
            else:
                continue
        if tag in _BLOCKS:
            close_line()
        name = None if ends or tag in ("html", "body") else frame_name(m["rest"])
        comments = bool(name and _COMMENTS.search(name))
        if tag in _ARTICLE:
            if comments and (marked or any(inside.values())):
                frame, depth = tag, 1
            else:
                inside[tag] = max(0, inside[tag] + (-1 if ends else 1))
                doubt = doubt if ends else ""
        elif not ends and (name or tag in _FRAME or tag == "header" and not any(inside.values())):
            frame, depth = tag, 1
        elif tag == doubt:
            doubt_depth += -1 if ends else 1
            doubt = doubt if doubt_depth else ""
        elif name == "" and not doubt:
            doubt, doubt_depth = tag, 1
    if not frame:
        run.append(html.unescape(page[at:]))
    close_line()
    found = marked or other
    return [line for line, _ in found], [sure for _, sure in found]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places of the lines in the longest common subsequence with another page's lines."""
    places = defaultdict(list)
    for j, line in enumerate(others):
        places[line].append(j)
    ends: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    shared, link = set(), last[-1] if last else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def are_copies(lines: list[str], others: list[str]) -> bool:
    """Whether two pages hold the same article, perhaps in another frame."""
    sizes = [sum(map(len, x)) for x in (lines, others)]
    shared = sum(len(lines[i]) for i in shared_lines(lines, others))
    return shared >= COPIED_OF_SHORTER * min(sizes) and shared >= COPIED_OF_LONGER * max(sizes)


def own_lines(lines: list[str], sure: list[bool], others: list[str] | None) -> list[str]:
    """A page's lines without those in doubt that its neighbour shares; a copy's lines all stay."""
    if not others or are_copies(lines, others):
        return lines
    shared = shared_lines(lines, others)
    return [line for i, line in enumerate(lines) if sure[i] or i not in shared]


def _lines(pages: DataFrame) -> DataFrame:
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(page.as_py() or "") for page in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found], pa.list_(pa.bool_()))],
                ["page_id", "url", "lines", "sure"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(lines, "page_id long, url string, lines array<string>, sure array<boolean>")


def _copied_neighbours(ranked: DataFrame, pages: DataFrame) -> DataFrame:
    """Links a and b between the ranks of neighbours on one host that are copies."""
    next_one = ranked.select((F.col("rank") - 1).alias("rank"), F.col("page_id").alias("other"), F.col("host").alias("other_host"))
    others = pages.select(F.col("page_id").alias("other"), F.col("lines").alias("other_lines"))
    pairs = ranked.join(next_one, "rank").where("host = other_host").join(pages.select("page_id", "lines"), "page_id").join(others, "other")

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = [r for r, a, b in zip(*(c.to_pylist() for c in batch.columns)) if are_copies(a, b)]
            yield pa.record_batch([pa.array(ranks, pa.int64()), pa.array([r + 1 for r in ranks], pa.int64())], ["a", "b"])

    return pairs.select("rank", "lines", "other_lines").mapInArrow(copied, "a long, b long")


def _nearest(pages: DataFrame) -> DataFrame:
    """page_id and the page with the nearest URL path on the same host that isn't a copy, if any.

    Neighbours that are copies form a run. Pages are compared with the runs beside their own, of
    which the page with most lines stands for all: it has the frame that print versions lack.
    """
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    ranked = global_rank(
        pages.select("page_id", host.alias("host"), path.alias("path"), F.size("lines").alias("size")), [F.col("host"), F.col("path"), F.col("page_id")]
    )
    copied = connected_components(_copied_neighbours(ranked, pages)).select(F.col("node").alias("rank"), F.col("component_id").alias("copied"))
    placed = ranked.join(copied, "rank", "left").withColumn("run", F.coalesce("copied", "rank"))
    fullest = F.max(F.struct("size", -F.col("rank"), "page_id", "path"))
    runs = placed.groupBy("run", "host").agg((F.max("rank") + 1).alias("next"), fullest.alias("fullest"))
    following = runs.select(F.col("run").alias("next"), "host", F.col("fullest").alias("next_fullest"))
    beside = runs.join(following, ["next", "host"])
    both = beside.select("run", F.col("next_fullest").alias("other")).unionByName(beside.select(F.col("next").alias("run"), F.col("fullest").alias("other")))
    distance = F.levenshtein("path", "other.path")
    return placed.join(both, "run").groupBy("page_id").agg(F.min(F.struct(distance, "other.page_id"))["page_id"].alias("other"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text (a line for each block) and n_chars.

    Needs page_id (unique), url and html; ignores other columns. A null or empty page has an empty
    text. A page without a readable URL is compared with others of that kind.
    """
    lines = stored(_lines(pages))
    in_doubt = F.array_contains("sure", False)
    framed = lines.where(in_doubt)
    nearest = _nearest(framed.withColumn("url", F.coalesce("url", F.lit(""))))
    paired = framed.join(nearest, "page_id", "left").join(framed.select(F.col("page_id").alias("other"), F.col("lines").alias("other_lines")), "other", "left")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [own_lines(*page) for page in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(kept, pa.list_(pa.string()))], ["page_id", "url", "lines"])

    compared = paired.select("page_id", "url", "lines", "sure", "other_lines").mapInArrow(own, "page_id long, url string, lines array<string>")
    text = F.array_join("lines", "\n")
    return lines.where(~in_doubt).select("page_id", "url", "lines").unionByName(compared).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
