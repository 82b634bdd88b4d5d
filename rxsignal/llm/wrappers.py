"""Main text of web pages, by wrappers inferred for each site.

A page is a stream of text blocks, each named by the elements around it. Text that most pages of a site hold
at the same place is fixed and belongs to the template; all other text fills a slot. A site's wrapper is an
expression without alternatives over fixed texts and slots: pages are aligned with it one after the other, a
group that repeats becomes a repeated group ("+"), and what only some pages have becomes optional ("?").
Wrappers of parts of a site align in the same way, so a site of any size is worked on in parallel. A page's
article is what fills those slots of the wrapper that lie in the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.llm.frames import materialize, without
from rxsignal.llm.url_rules import host_and_path

PARTS = 32  # of a site, whose wrappers are aligned apart from each other first
FIXED_PAGES = 3  # different pages that hold a text at least before it can be fixed
_PERIOD = 4  # slots in a repeated group at most
_SHARE = 0.7  # of a site's text that the element around the article holds, where none is marked as article

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends where one of these begins, as its own end tag may be left out.
_ENDED_BY = {"p": frozenset("p li dt dd td th tr".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]), "option": frozenset(["option"])}
_BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
_ARTICLES = frozenset(["article", "main"])
_ASIDE = frozenset("nav header footer aside menu button dialog".split())
# Words in class, id or role that mark what isn't the article, unless most of the page's text is inside.
_ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu "
                         "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split())

# Names that say what an element has or allows, not what it is: "has-sidebar", "comments-open".
_STATES = re.compile(r"(?<![\w-])(?:[\w-]*-)?(?:has|no|with|without)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled|on|off)(?![\w-])")


def _tag(element: str) -> str:
    return element.lstrip("!").partition(".")[0]


def page_slots(html: str | None) -> list[tuple[str, str]]:
    """The page's blocks of text in order: the path of elements around each, and its text with single spaces.

    Markup, comments, scripts and styles are left out; an element that sets text apart from the article has
    a "!" before its name. Null and empty pages have no blocks. The head ends where text or an element of the
    body begins, as its end tag may be left out.
    """
    stack: list[str] = []
    slots: list[tuple[str, str]] = []
    text: list[str] = []
    at, html, article = 0, html or "", False

    def flush() -> None:
        if joined := " ".join("".join(text).split()):
            if stack and _tag(stack[-1]) == "head":
                stack.pop()
            slots.append(("/".join(stack), joined))
        text.clear()

    for match in _TOKEN.finditer(html):
        if match.start() > at:
            text.append(unescape(html[at:match.start()]))
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in _INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        flush()
        if match[2]:
            if any(_tag(e) == name for e in stack):
                while _tag(stack.pop()) != name:
                    pass
        elif name not in _VOID:
            while stack and (name in _ENDED_BY.get(_tag(stack[-1]), ()) or _tag(stack[-1]) == "p" and name in _BLOCKS_END_P or _tag(stack[-1]) == "head"):
                stack.pop()
            names = " ".join("".join(n) for n in _NAMES.findall(match[4])).lower()
            words = re.findall("[a-z]+", names)
            aside = {name, *re.findall("[a-z]+", _STATES.sub(" ", names))} & _ASIDE_WORDS
            if any(_tag(e) == "article" for e in stack):
                aside.discard("header")  # an article's own header holds its headline
            marked = name in _ASIDE and name != "header" or name == "form" or bool(aside) and name not in ("html", "body", *_ARTICLES)
            article = article or name in _ARTICLES and not any(e[0] == "!" for e in stack)
            stack.append(("!" if marked else "") + ".".join([name, *dict.fromkeys(words)]))
    text.append(unescape(html[at:]))
    flush()
    return slots if article else _unmark_wrappers(slots)


def _unmark_wrappers(slots: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Take the "!" from forms, and from elements that only their names mark, that hold most of the page's text.

    For example a layout named "has-sidebar", or a form around the whole body. Text inside menus, footers and the
    like doesn't count.
    """
    held, total = Counter(), 0
    for path, text in slots:
        parts = path.split("/")
        if "!" in path and any(e[:1] == "!" and _tag(e) in _ASIDE for e in parts):
            continue
        total += len(text)
        for i, element in enumerate(parts):
            if element[:1] == "!":
                held["/".join(parts[:i + 1])] += len(text)
    wide = {path for path, n in held.items() if 2 * n > total}
    if not wide:
        return slots
    out = []
    for path, text in slots:
        parts = path.split("/")
        out.append(("/".join(e[1:] if e[:1] == "!" and "/".join(parts[:i + 1]) in wide else e for i, e in enumerate(parts)), text))
    return out


# A wrapper is a list of [slots, repeated, optional], where slots is a tuple of paths or of one path.


def fold(paths: list[str]) -> list[list]:
    """A page's slots as an expression, with neighbouring repeats made one repeated group."""
    out: list[list] = []
    for path in paths:
        out.append([(path,), False, False])
        while _fold_end(out):
            pass
    return out


def _fold_end(out: list[list]) -> bool:
    """Merge the end of the expression with an equal part just before it, if there is one."""
    for n in range(1, min(_PERIOD, len(out) - 1) + 1):
        end = tuple(p for x in out[-n:] for p in x[0])
        if out[-n - 1][0] == end or n == 1 and len(out[-2][0]) > 1 and out[-2][0][-1:] == end:  # any slot of a group may repeat
            del out[-n:]
            out[-1][1] = True
            return True
        if n > 1 and [x[0] for x in out[-n:]] == [x[0] for x in out[-2 * n:-n]]:
            out[-2 * n:] = [[end, True, False]]
            return True
    return False


def align(one: list[list], other: list[list]) -> list[list]:
    """The narrowest expression without alternatives that this alignment finds for what either describes."""
    if one == other:
        return one
    a, b = [x[0] for x in one], [x[0] for x in other]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(one[i:j], other[k:m])]
        else:
            out += [[x[0], x[1], True] for x in [*one[i:j], *other[k:m]]]
    return out


def _text(expression: list[list]) -> str:
    """Readable form: groups with several slots in brackets."""
    one = lambda x: (f"({' '.join(x[0])})" if len(x[0]) > 1 else x[0][0]) + "+" * x[1] + "?" * x[2]
    return " ".join(map(one, expression))


def article_slots(sizes: dict[str, int]) -> list[str]:
    """The slots that hold the article, given how much text each slot of a site holds.

    Slots inside an element that sets text apart never count. Of the rest, those inside an article or main
    element are taken if there are any, else those below the innermost element with most of the text.
    """
    free = {path: n for path, n in sizes.items() if "!" not in path}
    marked = [p for p in free if any(e.partition(".")[0] in _ARTICLES for e in p.split("/"))]
    if marked or not free:
        return sorted(marked)
    root: list[str] = []
    while True:
        below = Counter()
        for path, n in free.items():
            parts = path.split("/")
            if parts[:len(root)] == root and len(parts) > len(root) + 1:  # the element around a slot, not the slot itself
                below[parts[len(root)]] += n
        best, n = max(below.items(), key=lambda x: (x[1], x[0]), default=("", 0))
        if n < _SHARE * sum(free.values()):
            return sorted(p for p in free if p.split("/")[:len(root)] == root)
        root.append(best)


def _fixed(path: str, text: str) -> str:
    """The name of a text at its place, for texts that a template fixes."""
    return f"{path}={blake2b(text.encode(), digest_size=8).hexdigest()}"


def page_article(slots: list[tuple[str, str]], site: set[str], fixed: set[str] = frozenset()) -> str:
    """The page's article: what fills the site's article slots, without the texts that the template fixes.

    If the slots hold less than half of what isn't set apart, the page follows another template than most of
    the site, and its own text tells where its article is. If most of an article is fixed, the site's pages are
    copies of one another, and it stays whole.
    """
    sizes, varies = Counter(), []
    for path, text in slots:
        varies.append(not fixed or _fixed(path, text) not in fixed)
        sizes[path] += len(text) * varies[-1]
    if 2 * sum(n for path, n in sizes.items() if path in site) < sum(n for path, n in sizes.items() if "!" not in path):
        site = set(article_slots(sizes))
    article = [(text, own) for (path, text), own in zip(slots, varies) if path in site]
    whole = 2 * sum(own for _, own in article) < len(article)
    return "\n".join(text for text, own in article if own or whole)


_WRAPPER = "host string, wrapper string"


def _merge(rows: pa.Table) -> pa.Table:
    expression, sizes = None, Counter()
    for wrapper in sorted(rows["wrapper"].to_pylist()):
        other, more = json.loads(wrapper)
        other = [[tuple(x[0]), *x[1:]] for x in other]
        expression = other if expression is None else align(expression, other)
        sizes.update(more)
    return pa.table({"host": rows["host"][:1], "wrapper": [json.dumps([expression, sizes])]})


def _streams(pages: DataFrame) -> DataFrame:
    """Each page (host, html) as its blocks in order: paths, sizes, and texts, null where an element sets them apart."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_slots(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("host"), pa.array([[path for path, _ in page] for page in found], pa.list_(pa.string())),
                pa.array([[len(text) for _, text in page] for page in found], pa.list_(pa.int64())),
                pa.array([[None if "!" in path else _fixed(path, text) for path, text in page] for page in found], pa.list_(pa.string()))],
                ["host", "paths", "sizes", "texts"])

    return pages.select("host", "html").mapInArrow(read, "host string, paths array<string>, sizes array<long>, texts array<string>")


def fixed_texts(streams: DataFrame) -> DataFrame:
    """The texts that more than half of a site's different pages hold at the same place: host, fixed.

    A site has at most twice as many as an average page has blocks. Pages with equal texts count once.
    """
    texts = F.transform(F.array_distinct(F.array_compact("texts")), lambda x: F.xxhash64(x))
    different = streams.select("host", texts.alias("texts")).filter(F.size("texts") > 0).distinct()
    pages = different.groupBy("host").agg(F.count("*").alias("pages"))
    held = different.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    return held.filter(F.col("n") >= FIXED_PAGES).join(pages, "host").filter("2 * n > pages").groupBy("host").agg(
        F.sort_array(F.collect_list("text")).alias("fixed"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host, from all its pages (host, html): host, expression, slots (those of the article) and fixed
    (texts of the template)."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites: dict[str, tuple[list, Counter, set]] = {}
            for host, paths, lengths, fixed in zip(*(batch.column(c).to_pylist() for c in ("host", "paths", "sizes", "fixed"))):
                page = fold([text or path for path, text in zip(paths, fixed)])
                form = _text(page)
                expression, sizes, seen = sites.get(host) or (page, Counter(), set())
                if form not in seen:
                    expression = align(expression, page)
                    seen.add(form)
                for path, length, text in zip(paths, lengths, fixed):
                    sizes[path] += 0 if text else length
                sites[host] = expression, sizes, seen
            yield pa.RecordBatch.from_arrays([pa.array(list(sites), pa.string()), pa.array(
                [json.dumps([e, n]) for e, n, _ in sites.values()], pa.string())], ["host", "wrapper"])

    def finish(rows: pa.Table) -> pa.Table:
        expression, sizes = json.loads(_merge(rows)["wrapper"][0].as_py())
        parts = {part for x in expression for part in x[0]}
        fixed = sorted(part for part in parts if "=" in part)
        slots = article_slots({path: sizes[path] for path in {part.partition("=")[0] for part in parts}})
        return pa.table({"host": rows["host"][:1], "expression": [_text(expression)], "slots": pa.array([slots], pa.list_(pa.string())),
                         "fixed": pa.array([fixed], pa.list_(pa.string()))})

    streams = materialize(_streams(pages), "streams")
    template = materialize(fixed_texts(streams), "fixed")
    marked = streams.join(template, "host", "left").select("host", "paths", "sizes", F.transform(
        "texts", lambda x: F.when(F.array_contains("fixed", F.xxhash64(x)), x)).alias("fixed"))
    learned = marked.mapInArrow(learn, _WRAPPER).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)))
    parts = learned.groupBy("host", "part").applyInArrow(_merge, _WRAPPER)
    return parts.groupBy("host").applyInArrow(finish, "host string, expression string, slots array<string>, fixed array<string>")


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add text, the article of each page: its blocks in page order, one a line, with single spaces inside.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out, and so is
    text that more than half of a site's pages repeat at the same place; an article's own header stays. Character
    references are decoded. A page with nothing else, null and empty pages have an empty text.
    Pages without a host are one site. A column named text is replaced.
    """
    pages = without(pages, "text")
    host = host_and_path(F.col(url))[0]
    wrappers = materialize(infer_wrappers(pages.select(host.alias("host"), F.col(html).alias("html"))), "wrappers")
    site = wrappers.select(F.col("host").alias("site of the page"), F.col("slots").alias("slots of the article"), F.col("fixed").alias("texts of the template"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, slots, fixed in zip(*(batch.column(c) for c in (html, "slots of the article", "texts of the template"))):
                texts.append(page_article(page_slots(page.as_py()), set(slots.as_py() or ()), set(fixed.as_py() or ())))
            kept = [i for i, name in enumerate(batch.schema.names) if name in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(texts, pa.string())], [*names, "text"])

    names = pages.columns
    return pages.join(site, host == F.col("site of the page"), "left").drop("site of the page").mapInArrow(
        run, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
