"""Main text of web pages from container paths that a host's pages agree on.

Pages of one host share a template.  Each page scores its containers by the prose
in them and votes for the best one, widened to the title, intro and sections that
stand beside it and named by its path of tags and classes with digits generalised.  The votes are summed for each host in Spark, and every page
is then read again with its host's winning path, so that an odd page, with a long
comment thread or a short article, is still cut where its neighbours are.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowseq.llm.columns import map_columns
from flowseq.session import new_work_dir

# Elements whose contents are never part of an article's text.
HIDDEN = frozenset("""
script style noscript template head title nav footer aside form button select textarea
iframe svg canvas object video audio dialog menu
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stay within a line of text; all others start a new block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
# Containers that may hold a page's article.
CONTAINERS = frozenset("article main section div td body center blockquote".split())
# Whole names in a class, id or role that mark page furniture, alone or beside a word for a place or a part.  Names of a
# layout's state, such as has-sidebar or comments-open, stand on elements around an article and don't match.
_PLACE = r"(?:(?:site|page|main|global|top|bottom|left|right|header|footer|primary|secondary|post|entry|article|blog|js|sticky|floating|inline|mobile)[_-]+)*"
_PART = (r"(?:[_-]*(?:area|banner|bar|block|body|bottom|box|button|container|content|desktop|dialog|follow|footer|form|header|holder|icon|inner|"
         r"item|left|link|list|main|media|menu|message|mobile|nav|notice|overlay|panel|post|primary|right|secondary|section|share|signup|slot|"
         r"stories|subscribe|text|thread|top|unit|widget|wrap|wrapper|\d)s?)*")
FURNITURE = re.compile(
    _PLACE + r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|promotion|related|search|share|sharing|sidebar|signup|header|"
    r"social|sponsor|sponsored|subscribe|toolbar|widget)" + _PART, re.I)
COMMENTS = re.compile(_PLACE + r"(?:comments?|comment-?list|disqus|replies|respond|reader-comments)" + _PART, re.I)
# Containers nested deeper than this count as part of the last one.
MOST_NESTED = 60
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Unlinked characters from which a block is prose, and not a label or a date.
LEAST_PROSE = 80
# Hosts whose paths are sent to every task (some 100 bytes each), and the tasks that share a host's pages beyond that.
MOST_BROADCAST = 200_000
HOST_PARTS = 64
_CLOSES_PARAGRAPH = frozenset("""
address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul
""".split())
_CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())


# A comment, a raw element with all it holds, a declaration, or a tag.  What is not closed runs to the end, a tag only to
# the next one.  Nothing is read twice, so that broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|(?=<)|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.I)


@functools.lru_cache(1 << 14)
def describe_tag(tag: str, attributes: str) -> tuple[bool, str, str]:
    """Whether an element is hidden, what its names suggest ("furniture", "comments" or nothing), and its label in a path."""
    names = {k.lower(): a or b or c for k, a, b, c in reversed(_NAMES.findall(attributes))}
    words = [] if tag in ("html", "body", "article", "main") else " ".join(names.values()).split()
    suggests = "comments" if any(map(COMMENTS.fullmatch, words)) else "furniture" if any(map(FURNITURE.fullmatch, words)) else ""
    hidden = tag in HIDDEN or bool(_HIDDEN_ATTRIBUTE.search(attributes))
    return hidden, suggests, re.sub(r"\d+", "#", ".".join([tag, *sorted(names.get("class", "").split())]))


def read_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """``(text, container path, characters within links, whether a heading)`` of each visible block in page order.

    Character references are decoded and white space in a block becomes one blank.
    Elements whose names suggest page furniture are left out, unless they hold the
    page's ``main`` or ``h1`` element, or no article would remain without them.
    """
    blocks: list[tuple[tuple[str, str, int, bool], tuple[int, ...]]] = []
    opened: list[tuple[str, str, bool, tuple[int, ...], int]] = []  # tag, container path, hidden, suspects around it, containers around it
    inside: Counter[str] = Counter()      # open elements by tag
    kinds: list[str] = []                 # what the names of each suspect suggest
    cleared: set[int] = set()             # suspects that are no furniture
    pieces: list[str] = []
    path, hidden, suspects, depth, block_path, linked, done = "", False, (), 0, "", 0, 0

    def end_block():
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                blocks.append(((text, block_path, linked, any(inside[h] for h in HEADINGS)), suspects))
            pieces.clear()
        linked = 0

    def close_to(tag: str):
        nonlocal path, hidden, suspects, depth
        while opened:
            last = opened.pop()[0]
            inside[last] -= 1
            if last == tag:
                break
        _, path, hidden, suspects, depth = opened[-1] if opened else ("", "", False, (), 0)

    for found in _MARKUP.finditer(page):
        if found.start() > done and not hidden:
            if not pieces:
                block_path = path
            pieces.append(page[done: found.start()])
            linked += (found.start() - done) * (inside["a"] > 0)
        done = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br" and pieces:
            pieces.append(" ")
        if found[2]:
            if inside[tag]:
                close_to(tag)
            continue
        if tag in VOID:
            continue
        if tag in _CLOSES_PARAGRAPH and inside["p"]:
            close_to("p")
        elif tag in _CLOSES_ITSELF and opened and opened[-1][0] == tag:
            close_to(tag)
        own_hidden, suggests, label = describe_tag(tag, found[4])
        hidden = hidden or own_hidden or (tag == "header" and not (inside["article"] or inside["main"]))
        if suggests and not hidden and len(suspects) < MOST_NESTED:
            if tag in INLINE:
                end_block()
            suspects += (len(kinds),)
            kinds.append(suggests)
        if tag in ("h1", "main") and not hidden:
            cleared.update(suspects)
        if tag in CONTAINERS and depth < MOST_NESTED:
            path, depth = f"{path}>{label}" if path else label, depth + 1
        inside[tag] += 1
        opened.append((tag, path, hidden, suspects, depth))
    if not hidden and done < len(page):
        block_path = block_path if pieces else path
        pieces.append(page[done:])
    end_block()
    return _without_furniture(blocks, kinds, cleared)


def _without_furniture(blocks: list[tuple[tuple, tuple[int, ...]]], kinds: list[str], cleared: set[int]) -> list[tuple[str, str, int, bool]]:
    """The blocks outside suspects.

    Where these have neither prose nor a heading, those suspects count as the article
    that hold most prose, if it is more than one block and not among comments.
    """
    left = [block for block, suspects in blocks if cleared.issuperset(suspects)]
    if any(is_prose(block) or block[3] for block in left):
        return left
    prose, number = Counter(), Counter()
    for block, suspects in blocks:
        if is_prose(block) and not any(kinds[s] == "comments" and s not in cleared for s in suspects):
            prose[suspects] += len(block[0])
            number[suspects] += 1
    most = max(prose, key=prose.get, default=())
    cleared = cleared.union(most) if number[most] > 1 else cleared
    return [block for block, suspects in blocks if cleared.issuperset(suspects)]


def is_prose(block: tuple[str, str, int, bool]) -> bool:
    return len(block[0]) - 2 * block[2] >= LEAST_PROSE


def within(path: str, container: str) -> bool:
    return path == container or path.startswith(container + ">")


def container_scores(blocks: list[tuple[str, str, int, bool]]) -> dict[str, float]:
    """Each container's prose: unlinked characters directly in it, and half of those one level down, and so on."""
    scores: dict[str, float] = {}
    for text, path, linked, _ in blocks:
        prose = max(0, len(text) - 2 * linked)
        while path:
            scores[path] = scores.get(path, 0.0) + prose
            path, prose = path.rpartition(">")[0], prose / 2
    return scores


def best_container(blocks: list[tuple[str, str, int, bool]]) -> str:
    """The container with the highest score, widened; the outer one of equals, and none for a page without text."""
    scores = container_scores(blocks)
    return widened(blocks, max(scores, key=lambda p: (scores[p], -len(p), p))) if scores else ""


def widened(blocks: list[tuple[str, str, int, bool]], container: str) -> str:
    """The outermost container around this one to which every step adds mostly headings and prose.

    Steps that add nothing are passed over.
    """
    outer = container
    while outer := outer.rpartition(">")[0]:
        added = [block for block in blocks if within(block[1], outer) and not within(block[1], container)]
        content = sum(len(text) for text, *_, heading in added if heading)
        content += sum(len(block[0]) for block in added if is_prose(block) and not block[3])
        if 2 * content < sum(len(text) for text, *_ in added):
            break
        if added:
            container = outer
    return container


def article_text(blocks: list[tuple[str, str, int, bool]], container: str | None) -> str:
    """The blocks in ``container``, or in the page's own best one where it lacks that."""
    chosen = [text for text, path, *_ in blocks if within(path, container)] if container else []
    if not chosen:
        own = best_container(blocks)
        chosen = [text for text, path, *_ in blocks if within(path, own)] if own else [text for text, *_ in blocks]
    return "\n".join(chosen)


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``container``: the path with the most votes among each host's pages.

    Pages without text do not vote.  Ties go to the path that comes first.
    """

    def make():
        def vote(columns: dict) -> dict:
            return {"host": columns["host"], "container": [best_container(read_blocks(h)) for h in columns["html"]]}

        return vote

    votes = map_columns(pages.select("host", "html"), "host string, container string", make)
    counts = votes.filter(F.col("container") != "").groupBy("host", "container").count()
    most = counts.groupBy("host").agg(F.max("count").alias("count"))
    return counts.join(most, ["host", "count"]).groupBy("host").agg(F.min("container").alias("container"))


def with_containers(pages: DataFrame, paths: DataFrame, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Pages with the ``container`` of their ``host``, where it has one.

    Up to ``most_broadcast`` hosts are sent to every task, so that pages stay where they
    are.  With more hosts, the pages of each are dealt over several tasks.
    """
    if paths.count() <= most_broadcast:
        return pages.join(F.broadcast(paths), "host", "left")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")
    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    return dealt.join(paths.select("*", parts), ["host", "part"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of every whole page.

    Null or empty ``html`` gives an empty text.  Pages whose ``url`` is null or
    names no host vote together.  Repeated rows each get a result; columns other
    than ``page_id``, ``url`` and ``html`` are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    work = new_work_dir(pages.sparkSession, "page-paths")
    winning_paths(rows).write.parquet(f"{work}/paths")
    matched = with_containers(rows, pages.sparkSession.read.parquet(f"{work}/paths")).select("page_id", "url", "html", "container")

    def make():
        def extract(columns: dict) -> dict:
            texts = [article_text(read_blocks(h), c) for h, c in zip(columns["html"], columns["container"])]
            return {"page_id": columns["page_id"], "url": columns["url"], "text": texts}

        return extract

    return map_columns(matched, "page_id long, url string, text string", make)
