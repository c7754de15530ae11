"""Main text of web pages by wrappers that are inferred for each host.

A page is a stream of structural tokens: block tags, and texts with the containers they lie
in. Runs of equal structure fold into one repeated group. Pages of one host are aligned one
after another: what only some of them have becomes optional, and a text that differs between
them becomes a slot. The result is a regular expression without unions, the wrapper. Its
slots tell which texts belong to the article: those in an article or main element or, on
pages without one, those outside of menus, notices and the like that differ between pages.
A container whose name only hints at a menu or notice ("no-sidebar") belongs to the article
if its texts differ between pages. Inside the article too, a text that every page of the host
repeats at the same item of the wrapper, such as a line on copyright, is part of the template.

Each task aligns the pages it reads, and only the small wrappers are brought together by
host, so that a host with a third of all pages costs no more than others.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# What a browser doesn't show as text, and what isn't the article's own text.
RAW_ELEMENTS = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "head"}
OTHER_ELEMENTS = {"nav", "aside", "footer", "form", "button", "menu", "dialog"}
FIELD_ELEMENTS = {"label", "legend", "fieldset", "output"}
OTHER_WORDS = re.compile(
    r"ads?|advert\w*|promo\w*|sponsor\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscri\w+|social|shar(?:e|ing)|"
    r"related|sidebar|comments?|replies|disqus|breadcrumbs?|menu|nav(?:bar|igation|links?|menu)?|footer|masthead", re.IGNORECASE)
# What a name may hold besides such a word and still mean the same: "site-footer", "comment-list", "ad-3".
FRAME_WORDS = re.compile(
    r"site|page|post|entry|top|bottom|inline|box|wrap(?:per)?|container|list|items?|links?|buttons?|bar|block|area|slot|unit|widget|section|form|"
    r"signup|posts|articles|\d+|", re.IGNORECASE)
# Their classes describe the page or the article as a whole, and their ids what the text is about.
NEVER_OTHER = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
TEMPLATE_PAGES = 3  # different pages that must share a text of the article before it counts as the host's
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small",
          "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
LEAF_BLOCKS = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}

# No tag runs past the next "<" outside of quotes, so that unclosed ones cost no second look at the rest of the page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^=<>]|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>|<[!?/][^<>]*+>""", re.DOTALL)
# What only a form around a whole page holds, or else the form's end.
_IN_PAGE_FORM = re.compile(r"<(?:(/form)|article|main|h1|nav|header|footer)\b", re.IGNORECASE)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LONGEST_GROUP = 12

# The marks of a place, behind a space, which no tag name has.
_OTHER, _DOUBTFUL = " other", " doubtful"


def _name_mark(names: str) -> tuple[str, str]:
    """What the classes, id and role of an element say about it: a mark or nothing, and the word that a doubtful name has."""
    doubtful = ""
    for name in names.split():
        parts = re.split("[_-]", name)
        words = [x for x in parts if OTHER_WORDS.fullmatch(x)]
        if words and all(x in words or FRAME_WORDS.fullmatch(x) for x in parts):
            return _OTHER, ""
        doubtful = doubtful or "".join(words[:1]).lower()
    return (_DOUBTFUL, doubtful) if doubtful else ("", "")


def page_blocks(page: str) -> list[tuple[str, str, bool]]:
    """The texts of a page in order, each with its place and whether it is a heading.

    A place is the containers around the text, and a mark if they hold no article text or may hold none.
    """
    blocks: list[tuple[str, str, bool]] = []
    open_: list[tuple[str, str, str]] = []
    pieces: list[str] = []
    at = 0
    form_known, around_page = 0, False  # up to where the last look into a form went, and what it found

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            place = "/".join(label for _, label, _ in open_ if label) + (open_[-1][2] if open_ else "")
            blocks.append((place, text, bool(open_) and open_[-1][0] in _HEADINGS))

    while True:
        tag = _TAG.search(page, at)
        pieces.append(page[at:tag.start() if tag else len(page)])
        if tag is None:
            close()
            return blocks
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name in INLINE and name not in (x for x, *_ in open_):
                continue
            close()
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
            continue
        if name in RAW_ELEMENTS:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            if name != "head":  # a head may lack its end; what it holds is skipped by itself
                close()
                at = end.end() if end else len(page)
            continue
        names = "" if name in NEVER_OTHER else " ".join(x for found in _NAMES.findall(tag[3]) for x in found if x)
        mark, word = _name_mark(names) if names else ("", "")
        if name == "form" and at > form_known:
            inside = _IN_PAGE_FORM.search(page, at)
            form_known, around_page = inside.start() if inside else len(page), bool(inside) and not inside[1]
        if name == "form" and around_page:
            mark = ""
        elif name in OTHER_ELEMENTS or name == "header" and not any(x in ("article", "main") for x, *_ in open_):
            mark = _OTHER
        elif name in FIELD_ELEMENTS and any(x == "form" for x, *_ in open_):
            mark = _OTHER
        if name in INLINE and mark != _OTHER:
            continue
        close()
        if name in EMPTY:
            continue
        if name in LEAF_BLOCKS and open_ and open_[-1][0] == name:
            open_.pop()
        label = name if mark or name not in LEAF_BLOCKS else ""
        label = f"{label}.{word}" if mark == _DOUBTFUL else label
        around = open_[-1][2] if open_ else ""
        if around == _OTHER or not mark and name not in ("article", "main"):  # an article in a doubtful container is none itself
            mark = around
        open_.append((name, label, mark))


# ------------------------------------------------------------------ wrappers

# A wrapper is a list of items [place, text or None for a slot, optional, repeated, number of pages, texts that all these pages have there].
# Texts stand as digests; headings are left out of the last, as articles of one site may well share theirs.

def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=9).hexdigest()


def _folded(blocks: list[tuple[str, str, bool]]) -> list[list]:
    """The page as a wrapper of its own, with runs of equal places folded into repeated items."""
    items: list[list] = []
    for place, text, heading in blocks:
        digest = _digest(text)
        items.append([place, digest, False, False, 1, set() if heading else {digest}])
        for size in range(1, min(_LONGEST_GROUP, len(items) // 2) + 1):
            one, two = items[-2 * size:-size], items[-size:]
            if [x[0] for x in one] == [x[0] for x in two]:
                for a, b in zip(one, two):
                    a[5].update(b[5])
                items[-2 * size:] = [[a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], True, 1, a[5]] for a, b in zip(one, two)]
                break
    return items


def _shared(x: list, y: list, pages: int) -> list:
    """The item that fits both."""
    return [x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3], pages, x[5] & y[5]]


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """A wrapper that fits the pages of both. Copies of one page count once, as they don't tell what different pages share."""
    if [(*x[:2], x[5]) for x in wrapper] == [(*x[:2], x[5]) for x in other]:
        return [_shared(x, y, max(x[4], y[4])) for x, y in zip(wrapper, other)]
    if [x[0] for x in wrapper] == [x[0] for x in other]:
        steps = [("equal", 0, len(wrapper), 0, len(other))]
    else:
        steps = SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in other], autojunk=False).get_opcodes()
    joined = []
    for kind, a, b, c, d in steps:
        if kind == "equal":
            joined += [_shared(x, y, x[4] + y[4]) for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            joined += [[*x[:2], True, *x[3:]] for x in [*wrapper[a:b], *other[c:d]]]
    return joined


def _to_json(wrapper: list[list]) -> str:
    return json.dumps([[*x[:5], sorted(x[5])] for x in wrapper])


def _from_json(text: str) -> list[list]:
    return [[*x[:5], set(x[5])] for x in json.loads(text)]


def _in_article(place: str) -> bool:
    return any(x in ("article", "main") for x in place.split(" ")[0].split("/"))


def article_places(wrapper: list[list]) -> tuple[set[str], set[str]]:
    """The places of article text: in article elements, and on pages that have none.

    For the latter, and in doubtful containers, a text that several pages have in common is taken for a part of the site.
    """
    free = [(x[0], x[1] is None or x[4] == 1) for x in wrapper if not x[0].endswith(_OTHER)]
    return ({place for place, differs in free if _in_article(place) and (differs or not place.endswith(_DOUBTFUL))},
            {place for place, differs in free if not _in_article(place) and differs})


def template_texts(wrapper: list[list]) -> dict[str, set[str]]:
    """By place, the digests of texts that all pages with an item of the wrapper have there."""
    found: dict[str, set[str]] = {}
    for item in wrapper:
        if item[4] >= TEMPLATE_PAGES and item[5]:
            found.setdefault(item[0], set()).update(item[5])
    return found


@lru_cache(maxsize=256)
def _rules(wrapper: str) -> tuple[set[str], set[str], dict[str, set[str]]]:
    """What a stored wrapper says: the places of article text with and without an article element, and the template's texts."""
    items = _from_json(wrapper)
    return *article_places(items), template_texts(items)


def main_text(page: str, wrapper: str) -> str:
    """The article's blocks in page order, joined by single spaces.

    Texts of the template go only where they are the smaller part: pages that share most of their text are copies of one article.
    """
    blocks = page_blocks(page)
    article, others, template = _rules(wrapper)
    places = article if any(_in_article(place) for place, *_ in blocks) else others
    texts = [(text, not heading and place in template and _digest(text) in template[place]) for place, text, heading in blocks if place in places]
    if 2 * sum(len(text) for text, common in texts if common) < sum(len(text) for text, _ in texts):
        texts = [x for x in texts if not x[1]]
    return " ".join(text for text, _ in texts)


def _wrapper_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of all hosts of a task, from its pages."""
    wrappers: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            items = _folded(page_blocks(page.as_py()))
            wrappers[host] = align(wrappers[host], items) if host in wrappers else items
    yield pa.record_batch({"host": pa.array(list(wrappers), pa.string()), "wrapper": pa.array([_to_json(x) for x in wrappers.values()], pa.string())})


def _joined_wrapper(parts: pa.Table) -> pa.Table:
    """One host's wrapper from those of the tasks."""
    wrapper: list | None = None
    for text in sorted(parts["wrapper"].to_pylist()):
        wrapper = _from_json(text) if wrapper is None else align(wrapper, _from_json(text))
    return pa.table({"host": parts["host"].slice(0, 1), "wrapper": pa.array([_to_json(wrapper)], pa.string())})


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), wrapper.as_py()) for page, wrapper in zip(batch.column("html"), batch.column("wrapper"))]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def extract_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text (empty if none) and n_chars for each row of pages (page_id, url and html).

    Null html counts as an empty page; pages without a url share one wrapper. Rows that repeat a
    page give the same text again. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = (hosted.select("host", "html").mapInArrow(_wrapper_rows, "host string, wrapper string")
                .groupBy("host").applyInArrow(_joined_wrapper, "host string, wrapper string"))
    page_id = pages.schema["page_id"].dataType.simpleString()
    texts = hosted.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        _text_rows, f"page_id {page_id}, url string, text string")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page of the pages table."""
    return extract_texts(read_table(spark, root, "pages", ["page_id", "url", "html"]))
