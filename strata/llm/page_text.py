"""Main text of web pages by wrappers inferred for each host.

A wrapper is a regular expression without alternatives over a host's markup:
tags, text slots, optional parts and repeated groups.  It starts as the markup
of one page and is aligned with further pages of the host.  Where texts
differ, the slot is variable; where tags differ, the odd part becomes optional
or, if it repeats what stands before it, a repeated group.  The element that
holds most variable text outside menus, notices and the like is where the
host's pages keep their article.
"""

from __future__ import annotations

import heapq
import html
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

# Pages of a host that its wrapper is inferred from, at most.
WRAPPER_PAGES = 12
LONGEST_GROUP = 6

# Pages of a host that differ in which of these they use have different layouts, and wrappers of their own.
LAYOUT_TAGS = ("article", "main", "section", "table")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    # A quote opens a value if it is closed again; what was read is never read in another way, so cut-off tags take no longer.
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " html li main nav ol p pre section table td th tr ul".split()
)
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words in class, id or role, that mark what isn't the article.
OUTSIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select title".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu nav"
    " navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
# Beside these, such a word tells of a page's state: "has-sidebar", "comments-open".
STATES = frozenset("closed disabled enabled has hide is no off on open with without".split())
# Elements that hold whole pages, whatever their names say.
WHOLE = frozenset("body html main".split())


@dataclass
class Part:
    """An item of a wrapper: a tag, a text slot or a repeated group, any of which may be optional."""

    label: str
    text: float = 0.0  # of a slot: mean characters in it, 0 while all pages have the same text there
    sample: str = ""
    group: list[Part] = field(default_factory=list)
    optional: bool = False


def extract_page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page as plain text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out.  Character references are
    decoded, white space within a block becomes one space, and blocks are
    joined by a line feed in page order.  A tag that the page's end cuts off
    is no text.  A null page is an empty one; pages without a host share a
    wrapper.

    Returns one row per page: the id and url columns, ``text`` (empty if there
    is none) and ``n_chars`` (its code points).
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    rows = rows.withColumn("host", F.concat_ws(" ", "host", *(F.when(F.col("html").contains(f"<{tag}"), tag) for tag in LAYOUT_TAGS)))
    wrappers = infer_wrappers(rows.select("id", "host", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.column("html"), batch.column("article").to_pylist(), batch.column("holding").to_pylist(), strict=True)
            texts = pa.array([article_text(page.as_py() or "", article, holding or ()) for page, article, holding in columns], pa.string())
            lengths = pa.array([len(t.as_py()) for t in texts], pa.int64())
            yield pa.record_batch([batch.column("id"), batch.column("url"), texts, lengths], names=["id", "url", "text", "n_chars"])

    placed = rows.join(wrappers.select("host", "article", "holding"), "host", "left").select("id", "url", "html", "article", "holding")
    out = placed.mapInArrow(extract, "id long, url string, text string, n_chars long")
    return out.toDF(id_col, url_col, "text", "n_chars")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its ``wrapper`` as text, the label of the element that holds the ``article``, and those ``holding`` a main heading.

    Takes ``id``, ``host`` (of pages laid out alike) and ``html``.  Each wrapper comes from the
    ``WRAPPER_PAGES`` pages of the host whose ids have the smallest hashes.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's candidates for the sample of every host."""
        chosen: dict[str, list[tuple[int, str]]] = {}
        for batch in batches:
            for k, (ident, host) in enumerate(zip(batch.column("id").to_pylist(), batch.column("host").to_pylist(), strict=True)):
                rank, own = -zlib.crc32(str(ident).encode()), chosen.setdefault(host, [])
                if len(own) < WRAPPER_PAGES or rank > own[0][0]:
                    (heapq.heappush if len(own) < WRAPPER_PAGES else heapq.heapreplace)(own, (rank, batch.column("html")[k].as_py() or ""))
            if len(chosen) > 1000:
                yield _rows(chosen)
                chosen = {}
        yield _rows(chosen)

    ranked = pages.mapInArrow(choose, "host string, rank long, html string")
    ranked = ranked.selectExpr("*", "row_number() OVER (PARTITION BY host ORDER BY rank, html) AS place").where(F.col("place") <= WRAPPER_PAGES)

    def infer(sample: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Part] = []
        for page in dict.fromkeys(sample.sort_values("place")["html"]):
            parts = folded(page_parts(page))
            wrapper = folded(aligned(wrapper, parts)) if wrapper else parts
        holding = heading_labels(wrapper)
        return pd.DataFrame({"host": [sample["host"].iloc[0]], "wrapper": [as_expression(wrapper)], "article": [article_label(wrapper, holding)], "holding": [holding]})

    inferred = ranked.groupBy("host").applyInPandas(infer, "host string, wrapper string, article string, holding array<string>")
    return staged(inferred, "wrappers")


def _rows(chosen: dict[str, list[tuple[int, str]]]) -> pa.RecordBatch:
    rows = [(host, -rank, page) for host, own in chosen.items() for rank, page in own]
    columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.string()))]
    return pa.record_batch(columns, names=["host", "rank", "html"])


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page as (kind, tag name, attributes or text); scripts, styles and comments give nothing."""
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield "text", "", page[at : m.start()]
        at = m.end()
        if m[3]:
            yield "end" if m[2] else "start", m[3].lower(), m[4]
    if at < len(page):
        yield "text", "", page[at:]


def _label(name: str, attributes: str, holding: Collection[str] = ()) -> tuple[str, bool]:
    """A start tag with its class, id and role, and whether it stands outside the article."""
    names = sorted({w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}) if "=" in attributes else []
    label = ".".join([name, *(w for w in names if not any(c.isdigit() for c in w))])
    return label, _is_outside(name, names, label, holding)


def _is_outside(name: str, names: list[str], label: str, holding: Collection[str]) -> bool:
    """Whether an element stands outside the article: by its tag, or by its names unless the wrapper has the main heading in it."""
    if name in OUTSIDE_TAGS:
        return True
    if name in WHOLE or label in holding:
        return False
    words = (set(re.split(r"[-_]", w)) for w in names)
    return any(w & OUTSIDE_NAMES and not w & STATES for w in words)


def page_parts(page: str) -> list[Part]:
    parts = []
    for kind, name, rest in _tokens(page):
        if kind == "text":
            text = " ".join(rest.split())
            if text:
                parts.append(Part("#", sample=text))
        elif name in BLOCKS or name in OUTSIDE_TAGS:
            parts.append(Part(_label(name, rest)[0] if kind == "start" else f"/{name}"))
    return parts


def _shape(part: Part) -> str:
    return f"({' '.join(map(_shape, part.group))})" if part.group else part.label


def folded(parts: list[Part]) -> list[Part]:
    """Put groups that repeat side by side into one repeated group."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        again = True
        while again:
            again = False
            shapes = [_shape(p) for p in out[-2 * LONGEST_GROUP :]]
            for n in range(1, LONGEST_GROUP + 1):
                if len(out) > n and out[-n - 1].group and shapes[-n - 1] == f"({' '.join(shapes[-n:])})":
                    out[-n - 1].group = _merged(out[-n - 1].group, out[-n:])
                    del out[-n:]
                    again = True
                elif n > 1 and len(shapes) >= 2 * n and shapes[-n:] == shapes[-2 * n : -n]:
                    out[-2 * n :] = [Part("group", group=_merged(out[-2 * n : -n], out[-n:]))]
                    again = True
                if again:
                    break
    return out


def _merged(one: list[Part], other: list[Part]) -> list[Part]:
    """Two runs of the same shape as one: texts that differ make a variable slot."""
    for a, b in zip(one, other, strict=True):
        if a.group:
            a.group = _merged(a.group, b.group)
        elif a.label == "#" and (a.text or b.text or a.sample != b.sample):
            a.text = (a.text or len(a.sample)) + (b.text or len(b.sample))
        a.optional |= b.optional
    return one


def aligned(wrapper: list[Part], page: list[Part]) -> list[Part]:
    """Extend a wrapper so that it also matches a page: what only one side has becomes optional."""
    a, b = list(map(_shape, wrapper)), list(map(_shape, page))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i] == b[j]:
            out += _merged([wrapper[i]], [page[j]])
            i, j = i + 1, j + 1
            continue
        odd = wrapper[i] if j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1] else page[j]
        i, j = (i + 1, j) if i < len(a) and odd is wrapper[i] else (i, j + 1)
        odd.optional = True
        out.append(odd)
    return out


def as_expression(wrapper: list[Part]) -> str:
    out = []
    for p in wrapper:
        item = f"({as_expression(p.group)})+" if p.group else ("#" if p.text else p.sample[:80]) if p.label == "#" else f"<{p.label}>"
        out.append(f"({item})?" if p.optional else item)
    return " ".join(out)


def heading_labels(wrapper: list[Part]) -> list[str]:
    """Elements that hold a main heading, and so the article, on the host's pages."""
    found: set[str] = set()
    stack: list[tuple[str, bool]] = []
    for part in _flat(wrapper):
        name = part.label.split(".")[0]
        if name == "h1" and not any(outside for _, outside in stack):
            found.update(label for label, _ in stack)
        if part.label.startswith("/"):
            _close(stack, part.label[1:])
        elif part.label != "#" and name not in VOID:
            stack.append((part.label, name in OUTSIDE_TAGS))
    return sorted(found)


def article_label(wrapper: list[Part], holding: Collection[str] = ()) -> str:
    """The innermost element that holds the main heading, if there is one, and most of the variable text outside menus and the like."""
    held: Counter = Counter()
    stack: list[tuple[str, bool]] = []
    varies = any(p.text for p in _flat(wrapper))  # else there was but one page: take its texts as they are

    for part in _flat(wrapper):
        if part.label == "#":
            if not any(outside for _, outside in stack):
                size = part.text if varies else len(part.sample)
                held.update({label: size for label, _ in stack if label.split(".")[0] in CONTAINERS})
        elif part.label.startswith("/"):
            _close(stack, part.label[1:])
        elif part.label.split(".")[0] not in VOID:
            name, *names = part.label.split(".")
            stack.append((part.label, _is_outside(name, names, part.label, holding)))
    if any(label in holding for label in held):  # a title belongs to its text
        held = Counter({label: size for label, size in held.items() if label in holding})
    if not held:
        return ""
    most = max(held.values())
    return [label for label, size in held.items() if size >= 0.6 * most][-1]


def _flat(parts: list[Part]) -> Iterator[Part]:
    for part in parts:
        if part.group:
            yield from _flat(part.group)
        else:
            yield part


def _close(stack: list[tuple[str, bool]], name: str) -> None:
    """Close the innermost open element of that name with all that was left open inside it."""
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0].split(".")[0] == name:
            del stack[k:]
            return


def article_text(page: str, article: str | None, holding: Collection[str] = ()) -> str:
    """The blocks of a page within its article element; of the whole page if it has no such element."""
    stack: list[tuple[str, bool]] = []
    everywhere: list[str] = [""]
    inside: list[str] = [""]
    depth = outside = 0
    found = False
    for kind, name, rest in _tokens(page):
        if kind == "text":
            if not outside:
                everywhere[-1] += rest
                if depth:
                    inside[-1] += rest
            continue
        if name in BLOCKS:
            everywhere.append("")
            inside.append("")
        elif name == "br":
            everywhere[-1] += " "
            inside[-1] += " "
        if name not in BLOCKS and name not in OUTSIDE_TAGS:
            continue
        if kind == "end":
            _close(stack, name)
        elif name not in VOID:
            stack.append(_label(name, rest, holding))
        depth = sum(label == article for label, _ in stack)
        outside = sum(out for _, out in stack)
        found |= depth > 0
    blocks = (" ".join(html.unescape(block).split()) for block in (inside if found else everywhere))
    return "\n".join(block for block in blocks if block)
