"""The main text of web pages, by scoring the containers of their paragraphs.

Paragraphs pass points for their length and commas to the elements around them,
fewer the further out; links take points away.  The container with most points
holds the article.  Its siblings are kept too, short or long, unless they are
mostly links; within an ``article`` or ``main`` element so are those of the
containers around it.  Navigation, notices, adverts, forms and comments never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import load_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold article text.
NOISE_TAGS = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
# Words in a class, id or role that mark page furniture.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promotion recommended "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing beside those: a name made of both kinds alone marks furniture even inside the article.
PLAIN_WORDS = frozenset(
    "area bar block body box button buttons container content form group inner item items link links list main module outer panel post posts "
    "primary row section site thread top bottom left right title widget wrap wrapper".split())
# An opening tag of the first set ends an open paragraph; list items and cells end their own kind.
ENDS_PARAGRAPH = BLOCKS - frozenset("caption tbody td tfoot th thead tr html body".split())
ENDS_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table article section div body html main".split())


# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[!/A-Za-z][^<>]*\Z")


class PageTree(HTMLParser):
    """Elements in page order, each with its parent, and the text blocks between block tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [0]
        # Whether a name holds a furniture word, and whether one is made of nothing else.
        self.hinted, self.marked = [False], [False]
        # Inside elements such as scripts, which stand amid the text of a block.
        self.silent = [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._text: list[str] = []
        self._linked = 0

    def _block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            inner = next((e for e in reversed(self.open) if self.tags[e] in BLOCKS), 0)
            self.blocks.append((inner, text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _close(self, tags: tuple[str, ...] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Leave the innermost open element of ``tags``, unless one of ``within`` stands before it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] in tags:
                del self.open[i:]
                return
            if self.tags[self.open[i]] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append("\n")
        if tag in BLOCKS:
            self._block()
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), _SCOPES)
        if tag in ENDS_SAME:
            self._close(ENDS_SAME[tag], _SCOPES)
        if tag in VOID:
            return
        names = [re.findall("[a-z]+", name) for k, v in attrs if k in ("class", "id", "role") for name in (v or "").lower().split()]
        noisy = [words for words in names if not NOISE_WORDS.isdisjoint(words)]
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.silent.append(self.silent[self.open[-1]] or tag in NOISE_TAGS - BLOCKS)
        self.hinted.append(bool(noisy))
        self.marked.append(any(k == "hidden" for k, _ in attrs) or any((NOISE_WORDS | PLAIN_WORDS).issuperset(words) for words in noisy))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._block()
        self._close((tag,), frozenset() if tag in _SCOPES else frozenset(("article", "main", "body")))

    def handle_data(self, data: str) -> None:
        if self.silent[self.open[-1]]:
            return
        self._text.append(data)
        if any(self.tags[e] == "a" for e in self.open[-4:]):
            self._linked += len(data)

    def finish(self) -> None:
        self.close()
        self._block()


def _inside(parents: list[int], roots: set[int]) -> list[bool]:
    """For every element, whether it or an element around it is in ``roots``."""
    inside = [0 in roots]
    for e in range(1, len(parents)):
        inside.append(e in roots or inside[parents[e]])
    return inside


def _furniture(page: PageTree) -> list[bool]:
    """For every element, whether it belongs to page furniture.

    A hint in a name is enough outside articles.  Inside one, and around one, the whole name
    or the tag has to say so; an article's own header is part of it.  Articles within
    furniture, such as comments and teasers, are no articles, unless the page has no others.
    """
    tags, parents = page.tags, page.parents
    stories = {e for e, tag in enumerate(tags) if tag in ("article", "main")}
    within = _inside(parents, stories)
    sure = {e for e, tag in enumerate(tags) if page.marked[e] or tag in NOISE_TAGS and not (tag == "header" and within[e])}
    lost = _inside(parents, sure - {0})
    real = {e for e in stories if not lost[e]} or stories
    around = set()
    for e in real:
        while e and e not in around:
            around.add(e)
            e = parents[e]
    hinted = {e for e in range(1, len(tags)) if page.hinted[e] and not within[e]}
    return _inside(parents, (sure | hinted) - around - {0})


def main_text(html: str | None) -> str:
    """The article of a page, one line per text block; empty if there is none."""
    page = PageTree()
    page.feed(_CUT_TAG.sub("", html or ""))
    page.finish()
    tags, parents = page.tags, page.parents
    noise = _furniture(page)
    blocks = [b for b in page.blocks if not noise[b[0]]]

    points: dict[int, float] = defaultdict(float)
    length, linked = defaultdict(int), defaultdict(int)
    for element, text, links in blocks:
        gain, share, e = 1 + text.count(",") + min(len(text) / 100, 3), 1.0, element
        if tags[e] in ("p", "pre", "li", "td", "dd", "blockquote") or tags[e] in HEADINGS:
            e = parents[e]
        for level in range(4):
            points[e] += gain * share
            length[e] += len(text)
            linked[e] += links
            if e == 0:
                break
            e, share = parents[e], (0.5, 0.2, 0.1, 0)[level]
    if not points:
        return ""
    score = {e: p * (1 - linked[e] / max(1, length[e])) for e, p in points.items()}
    best = max(score, key=lambda e: (score[e], -e))

    size, links = [0] * len(tags), [0] * len(tags)
    for element, text, n in blocks:
        size[element] += len(text)
        links[element] += n
    for e in range(len(tags) - 1, 0, -1):
        size[parents[e]] += size[e]
        links[parents[e]] += links[e]
    # From the best container outwards, up to the outermost article around it, or one step where there is none.
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    last = max((i for i, e in enumerate(path) if tags[e] in ("article", "main")), default=1)
    keep, outer = {best}, set(path[1 : last + 1])
    keep |= {e for e in range(1, len(tags)) if parents[e] in outer and e not in path and (
        2 * links[e] < size[e] or tags[e] in HEADINGS or tags[e] == "p")}
    inside = _inside(parents, keep)
    return "\n".join(text for element, text, _ in blocks if inside[element] or element in outer)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a string column ``main_text``, from the whole ``html`` of every row.

    Null and empty pages give an empty text, as do pages without any text
    outside their furniture.  Character references are decoded and white space
    inside a block becomes one space.
    """
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(h.as_py()) for h in pages], pa.string())

    return pages.withColumn("main_text", F.arrow_udf(extract, "string")(F.col("html").cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_main_text(load_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
