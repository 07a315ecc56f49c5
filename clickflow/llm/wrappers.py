"""Main text of web pages by wrappers: union-free expressions over text slots, inferred from each host's pages."""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.components import saved

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?][^>]*>", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements whose content is text up to their end tag; none of it is shown as part of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An open element of the first kind ends where one of its set begins.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "svg", "canvas", "audio", "video", "object", "head"}
# Words in class, id and role that name what stands beside an article.
_ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_MAIN = {"article", "main"}
# Browsers flatten very deep pages as well; tags that are never closed can't nest without end then.
_DEEPEST = 128


def text_slots(page: str) -> list[tuple[str, str]]:
    """The page's text blocks in order: each one's path of elements and its text.

    A path names elements from the root, those beside an article with a `!`, or with a `~` where only their
    names say so. Character references are
    decoded, white space becomes one space; empty blocks are left out.
    """
    slots: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            slots.append(("/".join(label for name, label in stack if name in _BLOCKS or label != name), text))

    while found := _TOKEN.search(page, at):
        parts.append(page[at : found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if found[1] or found[4]:
            if any(name == open_name for open_name, _ in stack):
                if name in _BLOCKS or stack[-1][1] != stack[-1][0]:
                    flush()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _RAW:
            end = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append(" ")
        if name in _BLOCKS:
            flush()
        if name in _VOID:
            continue
        for depth in range(len(stack) - 1, -1, -1):
            if name in _ENDED_BY.get(stack[depth][0], ()):
                del stack[depth:]
                break
            if stack[depth][0] in _BLOCKS:
                break
        named = {word for value in _NAMES.findall(found[3] or found[6] or "") for word in re.split(r"[^a-z]+", value.lower())}
        mark = "!" if name in _ASIDE else "~" if named & _ASIDE_NAMES and name not in ("html", "body") else ""
        if mark and name not in _BLOCKS:
            flush()
        if len(stack) < _DEEPEST:
            stack.append((name, name + mark))
    parts.append(page[at:])
    flush()
    return judged(slots)


def judged(slots: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The slots with every `~` settled: an element that its names put aside is kept if the article is in it.

    So a name such as `has-sidebar` around the only article, or around all of the page, puts nothing aside.
    """
    plain = [path for path, _ in slots if "!" not in path and "~" not in path]
    if any(_MAIN & set(path.split("/")) for path in plain):
        return [(path.replace("~", "!"), text) for path, text in slots]
    settled = []
    for path, text in slots:
        steps = path.split("/")
        main = next((k for k, step in enumerate(steps) if step.rstrip("~") in _MAIN), -1)
        settled.append(("/".join([step.rstrip("~") for step in steps[: main + 1]] + [step.replace("~", "!") for step in steps[main + 1 :]]), text))
    if any("!" not in path for path, _ in settled):
        return settled
    return [(path.replace("~", ""), text) for path, text in slots]


# A slot's path, its mark (once, `?` optional, `+` repeated, `*` both), its characters and its text's digest, empty if it varies.
Wrapper = list[tuple[str, str, int, str]]
_OPTIONAL = {"": "?", "+": "*", "?": "?", "*": "*"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_HOLDERS = {"html", "body", "div", "section", "article", "main", "table", "tbody", "tr", "td"}


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def fold(items: Wrapper) -> Wrapper:
    """Makes neighbouring equal groups of up to four slots one repeated group.

    Between two slots that all pages have, those of one path that some pages lack become one slot: so a wrapper
    doesn't grow with the number of pages, and keeps the order of what they share, however long they are.
    """
    for size in range(1, 5):
        out: Wrapper = []
        at = 0
        while at < len(items):
            group = [slot[0] for slot in items[at : at + size]]
            if len(group) == size and [slot[0] for slot in out[-size:]] == group:
                for k, (path, _, chars, text) in enumerate(items[at : at + size], len(out) - size):
                    mark = "*" if out[k][1] in ("?", "*") else "+"
                    out[k] = (path, mark, out[k][2] + chars, text if text == out[k][3] else "")
                at += size
            else:
                out.append(items[at])
                at += 1
        items = out
    out, held = [], {}
    for path, mark, chars, text in items:
        if mark not in ("?", "*"):
            held = {}
        elif path in held:
            _, _, more, also = out[held[path]]
            out[held[path]] = (path, "*", chars + more, text if text == also else "")
            continue
        else:
            held[path] = len(out)
        out.append((path, mark, chars, text))
    return out


def partners(one: list[str], two: list[str]) -> list[tuple[int, int]]:
    """Places of equal paths, ascending on both sides, in time that grows with the length.

    What both begin and end with is paired first. In between, a path's n-th places belong together, and the longest
    ascending row of such pairs counts.
    """
    shorter = min(len(one), len(two))
    begin = next((k for k in range(shorter) if one[k] != two[k]), shorter)
    end = next((k for k in range(shorter - begin) if one[-1 - k] != two[-1 - k]), shorter - begin)
    places: dict[str, list[int]] = {}
    for k in range(len(two) - end - 1, begin - 1, -1):
        places.setdefault(two[k], []).append(k)
    lasts: list[int] = []
    rows: list[tuple] = []
    for k in range(begin, len(one) - end):
        if places.get(one[k]):
            place = places[one[k]].pop()
            length = bisect_left(lasts, place)
            lasts[length:length + 1] = [place]
            rows[length:length + 1] = [(k, place, rows[length - 1] if length else None)]
    middle, row = [], rows[-1] if rows else None
    while row:
        middle.append(row[:2])
        row = row[2]
    return [(k, k) for k in range(begin)] + middle[::-1] + [(len(one) - k, len(two) - k) for k in range(end, 0, -1)]


def align(one: Wrapper, two: Wrapper) -> Wrapper:
    """A wrapper for whatever either wrapper fits.

    Slots without a partner become optional, and partners that read differently a slot of varying text.
    """
    out: Wrapper = []
    paths = [slot[0] for slot in one], [slot[0] for slot in two]
    a = b = 0
    for k, m in [*partners(*paths), (len(one), len(two))]:
        out += [(path, _OPTIONAL[mark], chars, text) for path, mark, chars, text in one[a:k] + two[b:m]]
        if k < len(one):
            (path, mark, chars, text), (_, other, more, also) = one[k], two[m]
            marks = {mark, other} - {""}
            out.append((path, "" if not marks else marks.pop() if len(marks) == 1 else "*", chars + more, text if text == also else ""))
        a, b = k + 1, m + 1
    return out if paths[0] == paths[1] else fold(out)


def article_rule(wrapper: Wrapper, pages: int, least_pages: int) -> str:
    """What a host's wrapper says about its articles, as JSON: characters of text per path, and fixed texts.

    A slot that is on every page and always reads the same belongs to the host's template, if there are
    `least_pages` pages and others of their texts vary. Headings are never taken out as fixed texts.
    """
    slots = [slot for slot in wrapper if "!" not in slot[0]]
    judge = pages >= least_pages and any(not text for _, _, _, text in slots)
    chars: dict[str, int] = {}
    fixed: dict[str, list[str]] = {}
    for path, mark, size, text in slots:
        if not (judge and text and not mark):
            chars[path] = chars.get(path, 0) + size
        elif path.rsplit("/", 1)[-1] not in _HEADINGS:
            fixed.setdefault(path, []).append(text)
    return json.dumps({"chars": chars, "fixed": fixed})


def content_root(chars: dict[str, int]) -> str:
    """The element that holds the article, given how much text the host has at each of a page's paths.

    That is the outermost article or main element with at least half of the text; without one, the deepest
    element that holds nine tenths of it and the page's title.
    """
    inside: dict[str, int] = {}
    for path, size in chars.items():
        steps = path.split("/")
        for depth in range(1, len(steps) + 1):
            prefix = "/".join(steps[:depth])
            inside[prefix] = inside.get(prefix, 0) + size
    total = sum(chars.values())
    named = [prefix for prefix, size in inside.items() if prefix.rsplit("/", 1)[-1] in _MAIN and 2 * size >= total > 0]
    if named:
        return min(named, key=lambda p: p.count("/"))
    titles = [path for path, size in chars.items() if size and path.rsplit("/", 1)[-1] == "h1"]
    fitting = [
        prefix for prefix, size in inside.items()
        if prefix.rsplit("/", 1)[-1] in _HOLDERS and size >= 0.9 * total and all(title.startswith(f"{prefix}/") for title in titles)
    ]
    return max(fitting, key=lambda p: p.count("/"), default="")


def main_text(page: str, rule: dict) -> str:
    """The text of the page's slots inside its article, without the host's fixed texts, blocks parted by an empty line."""
    slots = [(path, text) for path, text in text_slots(page) if "!" not in path]
    root = content_root({path: rule["chars"].get(path, 0) for path, _ in slots})
    inside = [(path, text) for path, text in slots if not root or f"{path}/".startswith(f"{root}/")]
    own = [text for path, text in inside if path not in rule["fixed"] or digest(text) not in rule["fixed"][path]]
    return "\n\n".join(own or [text for _, text in inside])


def _written(wrapper: Wrapper) -> str:
    return "\n".join(f"{path} {mark} {chars} {text}" for path, mark, chars, text in wrapper)


def _read(text: str) -> Wrapper:
    rows = (line.split(" ") for line in text.split("\n") if line)
    return [(path, mark, int(chars), fixed) for path, mark, chars, fixed in rows]


def infer_rules(pages: DataFrame, html_column: str = "html", least_pages: int = 10, shapes_at_once: int = 2000) -> DataFrame:
    """(host, rule): what the wrapper of each `host`, aligned from all of its pages, says about its articles.

    Each task aligns the pages that it reads, so a host with many pages sends a few wrappers per task. These are
    aligned in 64 groups first and the groups' wrappers then. Pages of one structure are joined slot by slot.
    """

    def wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[tuple[str, ...], tuple[Wrapper, int]] = {}

        def aligned() -> pa.RecordBatch:
            hosts: dict[str, tuple[Wrapper, int]] = {}
            for (host, *_), (wrapper, count) in shapes.items():
                known = hosts.get(host)
                hosts[host] = (align(known[0], wrapper), known[1] + count) if known else (wrapper, count)
            shapes.clear()
            columns = [list(hosts), [_written(w) for w, _ in hosts.values()], [n for _, n in hosts.values()]]
            return pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], names=["host", "wrapper", "pages"])

        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column(html_column), strict=True):
                wrapper = fold([(path, "", len(text), digest(text)) for path, text in text_slots(page.as_py() or "")])
                if not wrapper:
                    continue
                shape = (host, *(slot[0] for slot in wrapper))
                known = shapes.get(shape)
                shapes[shape] = (align(known[0], wrapper), known[1] + 1) if known else (wrapper, 1)
                if len(shapes) >= shapes_at_once:
                    yield aligned()
        yield aligned()

    def merged(table: pa.Table) -> tuple[pa.Table, Wrapper, int]:
        wrapper: Wrapper = []
        for k, text in enumerate(sorted(table.column("wrapper").to_pylist())):
            wrapper = align(wrapper, _read(text)) if k else _read(text)
        return table.select(["host"]).slice(0, 1), wrapper, sum(table.column("pages").to_pylist())

    def part(table: pa.Table) -> pa.Table:
        host, wrapper, count = merged(table)
        return host.append_column("wrapper", pa.array([_written(wrapper)])).append_column("pages", pa.array([count]))

    def rule(table: pa.Table) -> pa.Table:
        host, wrapper, count = merged(table)
        return host.append_column("rule", pa.array([article_rule(wrapper, count, least_pages)]))

    schema = "host string, wrapper string, pages long"
    parts = pages.select("host", html_column).mapInArrow(wrappers, schema).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    return parts.groupBy("host", "part").applyInArrow(part, schema).groupBy("host").applyInArrow(rule, "host string, rule string")


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", broadcast_bytes: int = 32 << 20) -> DataFrame:
    """The pages with `text`, their article without what stands beside it; a column of that name is replaced.

    Slots inside navigation, headers, footers, sidebars, forms, notices, adverts and comments never
    count. Of the rest, the wrapper of the page's host says where its pages hold their text and which texts are
    the same on all of them; an article or main element is a hint only. Null and empty pages give an empty text;
    pages without a host share one wrapper. Time grows in proportion to a page's length.
    """
    host = F.coalesce(F.regexp_extract(url_column, "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    kept = pages.drop("text")
    hosted = kept.withColumn("host__", F.lower(host))
    rules = saved(infer_rules(hosted.select(F.col("host__").alias("host"), html_column), html_column)).toDF("host__", "rule__")
    if (rules.agg(F.sum(F.length("rule__") + F.length("host__"))).first()[0] or 0) <= broadcast_bytes:
        rules = F.broadcast(rules)
    joined = hosted.join(rules, "host__", "left").select(*kept.columns, "rule__")
    schema = joined.drop("rule__").schema.add("text", "string")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lru_cache(1000)(json.loads)
        for batch in batches:
            rows = zip(batch.column(html_column), batch.column("rule__"), strict=True)
            texts = [main_text(page.as_py() or "", read(rule.as_py() or '{"chars": {}, "fixed": {}}')) for page, rule in rows]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return joined.mapInArrow(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
