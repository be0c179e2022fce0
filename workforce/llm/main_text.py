"""The article text of web pages, without what a site puts around it.

Pages of one host come from a few templates.  A token of a page is an element
on its path or a text in it.  Tokens that occur equally often on every page
have the same occurrence vector and form a class.  A class of several tokens on
most of a host's pages is part of the template, and what the template leaves
open are slots.  The order and nesting of classes are not compared between pages,
and a frame on less than half of a host's pages is not recognised as template.

The element that holds most slot text over all pages of the host is where its
articles stand.  Its slots are the article, in page order, with those of the
elements around it that add more slot text than template, such as a headline.

Pages with the same content under several addresses count as one, or an article
with many copies would look like a template.

Occurrence vectors are compared by a sum of hashes, one per page, so they are
never put together and a host may have any number of pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.stored import stored
from workforce.llm.text_hash import chunks

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'/=>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_LETTER = re.compile(r"\w")
NAMING = {"class", "id", "role", "aria-label"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
AROUND = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "canvas", "object", "audio", "video", "head", "fieldset"}
ARTICLE = {"article", "main"}
#: Whole names in class, id or role that mark what stands around an article; "has-sidebar" tells of the page and marks nothing.
AROUND_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|global|main|top|bottom|left|right|primary|secondary|cookie)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menus?|nav|navbar|navigation|newsletter|notices?"
    r"|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|side|social|sponsor\w*|subscribe|toolbar|widgets?|complementary|contentinfo|search)(?!\S)", re.I)
#: Of these, the names that no part of a sentence has.
ADVERT_NAMES = re.compile(r"(?<!\S)(?:ads?|advert\w*|promo\w*|sponsor\w*)(?!\S)", re.I)

TOKENS = "array<struct<token: long, times: long, letters: long, depth: int>>"
MIN_PAGES = 10
MIN_SHARE = 0.5


class Block(NamedTuple):
    path: tuple[int, ...]  # tokens of the elements around it, from the root
    token: int
    text: str
    article: bool


def _attributes(tag: str) -> tuple[str, bool]:
    """What an element is called by its class, id, role and label, and whether it is hidden."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(tag):
        name, value = name.lower(), "".join(values)
        if name in NAMING:
            names.append(value)
        hidden |= name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and bool(_UNSEEN.search(value))
    return " ".join(names), hidden


def read_blocks(html: str) -> list[Block]:
    """The texts between block elements, outside of what markup itself sets apart from articles.

    A link or another inline element whose name sets it apart, such as
    "related", still belongs to the sentence it stands in; it goes where its
    block has no other words, or where it is an advert.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, int, bool, tuple[int, ...]]] = []  # name, token, inside an article, marked elements around
    marks: list[tuple[int, ...]] = []  # per block: the elements around it whose names set them apart
    headed: set[int] = set()  # marked elements with a headline
    n_marked = 0
    words: list[tuple[str, bool]] = []  # a text, and whether an inline element sets it apart
    apart: list[str] = []  # that element's name, once for each element of the name that is open in it
    apart_in = 0  # block elements around it
    at = skip = 0
    skipped = ""

    def end_block() -> None:
        text = " ".join("".join(w for w, _ in words).split())
        sentence = not any(aside for _, aside in words) or any(_LETTER.search(w) for w, aside in words if not aside)
        words.clear()
        if text and sentence:
            path = tuple(e[1] for e in open_)
            blocks.append(Block(path, crc32(text.encode("utf-8", "replace"), path[-1] if path else 0), text, bool(open_) and open_[-1][2]))
            marks.append(open_[-1][3] if open_ else ())

    end = len(html)
    while at < end:
        m = _MARKUP.search(html, at)
        if not skip:
            words.append((unescape(html[at:m.start() if m else end]), bool(apart)))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if not closing and name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if skip:
            if name == skipped and name not in VOID:
                skip += -1 if closing else not m[3].endswith("/")
            continue
        if name in INLINE:
            if name == "br":
                words.append((" ", False))
            if apart and name == apart[0]:
                apart.pop() if closing else apart.append(name)
            if closing or name in VOID or not m[3]:
                continue
        elif closing:
            end_block()
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
            if len(open_) < apart_in:
                apart.clear()  # its end tag is missing
            continue
        names, hidden = _attributes(m[3]) if m[3] else ("", False)
        if hidden or name in AROUND and not (name == "header" and open_ and open_[-1][2]) or name in INLINE and ADVERT_NAMES.search(names):
            if name not in INLINE:
                end_block()
            if name not in VOID and not m[3].endswith("/"):
                skip, skipped = 1, name
            continue
        if name in INLINE:
            if not apart and AROUND_NAMES.search(names):
                apart, apart_in = [name], len(open_)
            continue
        end_block()
        if name in VOID:
            continue
        if open_ and open_[-1][0] == name and name in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
            open_.pop()  # its end tag may be left out
            if len(open_) < apart_in:
                apart.clear()
        up = open_[-1] if open_ else ("", 0, False, ())
        around = up[3]
        if names and name not in ("html", "body") and (name not in ARTICLE or up[2]) and AROUND_NAMES.search(names):
            n_marked += 1
            around += (n_marked,)
        if name == "h1":
            headed.update(around)
        open_.append((name, crc32(f"{name} {names}".encode("utf-8", "replace"), up[1]), up[2] or name in ARTICLE or "main" in names.split(), around))
    end_block()
    return _unmarked(blocks, marks, headed) if n_marked else blocks


def _unmarked(blocks: list[Block], marks: list[tuple[int, ...]], headed: set[int]) -> list[Block]:
    """The blocks outside of marked elements; a mark is void on what holds the page's only articles, or its headline and most of its text."""
    letters, in_articles = Counter(), Counter()
    for block, around in zip(blocks, marks):
        for mark in around:
            letters[mark] += len(block.text)
            in_articles[mark] += len(block.text) * block.article
    total = sum(len(b.text) for b in blocks)
    void = {mark for mark in headed if 2 * letters[mark] > total}
    left = lambda: [b for b, around in zip(blocks, marks) if void.issuperset(around)]
    # Reader comments may be article elements too, so the largest comes first and the search ends at the first article.
    for mark, n in sorted(in_articles.items(), key=lambda x: (-x[1], x[0])):
        if not n or any(b.article for b in left()):
            break
        void.add(mark)
    return left()


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page: the id, url, text (blocks joined by an empty line) and n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, as are texts that are part of the host's
    template.  Character references are decoded, and white space inside a block
    becomes one space.  Null and empty pages have an empty text.  Pages without
    a host in their url, or of hosts with few pages, are read by their markup alone.
    """
    rows = pages.select(F.struct(F.col(id_column).alias("id"), F.col(url_column).alias("url")).alias("page"),
                        F.coalesce(F.lower(F.regexp_extract(F.col(url_column).cast("string"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit("")).alias("host"),
                        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("text"))
    templates = stored(_templates(rows.select("host", "text")), "page-templates")
    kind = rows.schema["page"].dataType.simpleString()
    return (rows.join(templates, "host", "left").mapInArrow(_articles, f"page {kind}, text string, n_chars long")
            .select(F.col("page.id").alias(id_column), F.col("page.url").alias(url_column), "text", "n_chars"))


def _templates(pages: DataFrame) -> DataFrame:
    """Per host with enough pages: the tokens of its template, and the element that holds its articles."""
    contents = (pages.filter("host != ''").mapInArrow(_occurrences, f"host string, page long, tokens {TOKENS}")
                .groupBy("host", "page").agg(F.min("tokens").alias("tokens")))
    tokens = stored(contents.select("host", "page", F.inline("tokens")).groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum((F.col("page") * F.col("times")).cast("decimal(38,0)")).alias("vector"),
        F.sum("letters").alias("letters"), F.max("depth").alias("depth")), "page-tokens")
    total = F.max(F.when(F.col("depth") == 0, F.struct("pages", "letters")))
    hosts = tokens.groupBy("host").agg(total.alias("all")).filter(F.col("all.pages") >= MIN_PAGES)
    usual = tokens.filter(F.col("pages") >= MIN_PAGES * MIN_SHARE).join(hosts, "host").filter(F.col("pages") >= MIN_SHARE * F.col("all.pages"))
    # Tokens with one occurrence vector are a class; a lone token is chance.
    classes = usual.groupBy("host", "vector").agg(F.collect_list(F.struct("token", "letters", "depth")).alias("members"), F.first("all").alias("all")).filter(F.size("members") > 1)
    members = classes.select("host", "all", F.inline("members"))
    # The deepest element that still holds most text is the articles' place.
    place = F.max_by("token", F.when((F.col("depth") > 0) & (F.col("letters") >= 0.8 * F.col("all.letters")), F.col("depth")))
    return members.groupBy("host").agg(F.collect_list(F.when(F.col("depth") < 0, F.col("token"))).alias("template"), place.alias("place"))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's content and tokens: texts have depth -1, the page itself 0, elements their own depth."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int64()), ("letters", pa.int64()), ("depth", pa.int32())]))
    for batch in batches:
        for part in chunks(batch, size=8 << 20):
            contents, tokens = [], []
            for html in part["text"].to_pylist():
                blocks = read_blocks(html)
                content = "\n".join([b.text for b in blocks if b.article] or [b.text for b in blocks])
                times, letters, depth = Counter({0: 1}), Counter(), {0: 0}
                for block in blocks:
                    times[block.token] += 1
                    depth[block.token] = -1
                    letters[0] += len(block.text)
                    for level, token in enumerate(block.path, 1):
                        times[token] = 1  # an element counts once a page, however much text its slots hold
                        letters[token] += len(block.text)
                        depth[token] = level
                contents.append(crc32(content.encode("utf-8", "replace")))
                tokens.append([{"token": t, "times": n, "letters": letters[t], "depth": depth[t]} for t, n in times.items()])
            yield pa.RecordBatch.from_arrays([part["host"], pa.array(contents, pa.int64()), pa.array(tokens, kind)], ["host", "page", "tokens"])


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, size=8 << 20):
            texts = [article(read_blocks(html), set(template or ()), place) for html, template, place in
                     zip(part["text"].to_pylist(), part["template"].to_pylist(), part["place"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["page"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page", "text", "n_chars"])


def article(blocks: list[Block], template: set[int], place: int | None) -> str:
    """Slots of the article: those in the page's own article element, else those where the host's articles stand."""
    inside = [b for b in blocks if b.article] or _around(blocks, template, place) or blocks
    return "\n\n".join(b.text for b in inside if b.token not in template)


def _around(blocks: list[Block], template: set[int], place: int | None) -> list[Block]:
    """The blocks of the outermost element around the place that adds more slot text than template."""
    path = next((b.path[:b.path.index(place)] for b in blocks if place in b.path), None)
    if path is None:
        return []
    added, outer = Counter(), set(path)
    for block in blocks:
        if place not in block.path:
            for token in outer.intersection(block.path):
                added[token] += -len(block.text) if block.token in template else len(block.text)
    widest = next((token for token in path if added[token] > 0), place)
    return [b for b in blocks if widest in b.path]
