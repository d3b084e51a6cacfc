"""The main text of web pages, by how text spreads over the pages' tag paths."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment, an element whose content isn't markup, a tag, or a declaration.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: An attribute that hides an element: ``hidden`` itself, not the word in another one's value.
_HIDDEN = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'])*?\s(?:hidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true\b"""
                     r"""|style\s*=\s*(?:"[^"]*?|'[^']*?)\bdisplay\s*:\s*none)""", re.I)

#: Elements within a block of text: they neither end it nor count in its path.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end when another of the same set starts.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
#: Elements within a container's text: lists, tables, quotes and their parts.
WITHIN_TEXT = frozenset("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot "
                        "th thead tr ul".split())
#: Elements and words in class, id or role that name what isn't the article.
ASIDE = frozenset("nav aside footer form menu button select dialog head".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|"
    r"search|share|sharing|sidebar|site-?header|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Classes that say how a page is laid out or what may be done with it; the article can be within.
LAYOUT_WORDS = re.compile(r"(?<!\S)\S*(?:sidebar-?(?:wrap\w*|layout|content)|(?:has|with|no|content|left|right|one|two|both)-sidebars?|"
                          r"comments?-(?:open|closed|enabled|disabled|on|off)|(?:has|with|no)-(?:comments?|ads?|menu|nav|banner))(?!\S)", re.I)
#: Elements that name the article itself.
ARTICLE = re.compile(r"^(?:article|main)$")
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:article\w*|entry-content|main|post-?(?:body|content)|story\w*)(?=$|[\s_-])", re.I)
_MARKS = re.compile(r"[.,;:!?。、，！？؟،]")


class Block(NamedTuple):
    """A run of text between block elements, with the path of elements from the root."""

    path: tuple[str, ...]
    text: str
    linked: bool  # whether links make up most of it


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks of text in order; markup, comments, scripts and styles are left out."""
    path: list[tuple[str, str]] = []  # element and its step in the path
    open_: Counter[str] = Counter()  # how many elements of each name are in the path
    parts: list[str] = []
    last = n_linked = 0
    in_link = False

    def block() -> Iterator[Block]:
        nonlocal n_linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        linked = 2 * n_linked > len(raw.strip())
        parts.clear()
        n_linked = 0
        if text:
            yield Block(tuple(step for _, step in path), text, linked)

    for tag in _TAG.finditer(page):
        parts.append(page[last:tag.start()])
        n_linked += in_link * len(parts[-1].strip())
        last = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["close"]
        if not name or name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        if tag["close"]:
            while open_[name]:  # ends the elements in it too
                ended = path.pop()[0]
                open_[ended] -= 1
                if ended == name:
                    break
            continue
        ended = CLOSED_BY.get(name, set()) | ({"p"} if name in ENDS_PARAGRAPH else set())
        if path and path[-1][0] in ended:
            open_[path.pop()[0]] -= 1
        if name in VOID:
            continue
        rest = tag["rest"]
        words = " ".join("".join(m) for m in _NAMES.findall(rest)) if "=" in rest else ""
        hidden = " hidden" if rest and _HIDDEN.match(rest) else ""
        if not rest.endswith("/"):
            open_[name] += 1
            path.append((name, f"{name} {words}{hidden}".rstrip()))
    parts.append(page[last:])
    yield from block()


def _named(path: tuple[str, ...]) -> int:
    """How deep a path enters an element named as the article: 0 if it doesn't, -1 if it enters one named otherwise."""
    depth = 0
    steps = [step.partition(" ") for step in path]
    # The page's main element is no part of what is around it.
    start = max((k for k, (name, _, words) in enumerate(steps) if name == "main"), default=0)
    for k, (name, _, words) in enumerate(steps[start:], start):
        words = LAYOUT_WORDS.sub("", words)
        if name in ASIDE or words == "hidden" or words.endswith(" hidden") or ASIDE_WORDS.search(words):
            if name not in ("html", "body", "main", "article"):
                return -1
        if name == "header" and not depth:
            return -1
        if not depth and (ARTICLE.match(name) or ARTICLE_WORDS.search(words)):
            depth = k + 1
    return depth


def _containers(paths: list[tuple[str, ...]], linked: np.ndarray) -> list[tuple[str, ...]]:
    """The container of each path: its parent, or for lists, tables and quotes the block whose text they belong to.

    That block has text of its own beside them; a table that lays out the whole page
    has none around it. Lists of links may be menus, so they stand for themselves.
    """
    def block_around(path: tuple[str, ...]) -> tuple[str, ...]:
        path = path[:-1]
        while path and path[-1].partition(" ")[0] in WITHIN_TEXT:
            path = path[:-1]
        return path

    own = {*paths, *(path[:-1] for path in paths if path and path[-1].partition(" ")[0] == "p")}
    return [around if (around := block_around(path)) in own and not links else path[:-1]
            for path, links in zip(paths, linked)]


def main_text(page: str | None, share: float = 0.2) -> str:
    """The page's main text: its content blocks in order, one on each line.

    For each tag path, the length and the punctuation of all its text are summed
    and set against its number of blocks. The ratios are smoothed over the page's
    order, so that headings and short paragraphs take part in the text around
    them, and fused over the paths of one container, whose highest ratio counts for
    its headings, paragraphs and lists alike. Paths of at least ``share`` of the
    page's highest ratio are content. The container is the element named as the
    article, if the page has one: all of it is content then. Or else it is the block
    around a paragraph, list, table or quote. Elements named as navigation, adverts,
    forms, notices or comments never take part.
    """
    found = list(blocks(page or ""))
    depths = {path: _named(path) for path in {b.path for b in found}}
    least = max(0, min(1, max(depths.values(), default=0)))
    found = [b for b in found if depths[b.path] >= least]
    if not found:
        return ""
    paths = list(dict.fromkeys(b.path for b in found))
    number = {path: k for k, path in enumerate(paths)}
    of = np.array([number[b.path] for b in found])
    lengths = np.array([len(b.text) for b in found], float)
    marks = np.array([len(_MARKS.findall(b.text)) for b in found], float)
    counts = np.bincount(of)
    ratios = (np.bincount(of, lengths) / counts) * (1 + np.bincount(of, marks) / counts)
    smooth = np.convolve(np.pad(ratios[of], 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    ratios = np.bincount(of, smooth) / counts
    linked = 2 * np.bincount(of, [b.linked for b in found]) > counts
    containers = [path[:depths[path]] if least else around for path, around in zip(paths, _containers(paths, linked))]
    fused: dict[tuple[str, ...], float] = {}
    for path, container, ratio in zip(paths, containers, ratios):
        for block in {path, container}:  # text right in a block counts for the lists in it too
            fused[block] = max(ratio, fused.get(block, 0.0))
    scores = np.array([fused[container] for container in containers])
    keep = scores >= share * scores.max()
    return "\n".join(b.text for b, k in zip(found, of) if keep[k])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the main text, of every row.

    Null and empty pages, and pages without main text, give an empty text.
    Repeated rows and rows without an id are treated like any other. Other columns
    are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    rows = pages.select(id_col, F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages, with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
