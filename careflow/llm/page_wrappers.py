"""Main text of web pages, through a wrapper inferred for each host.

Pages of one host come from the same templates. Each page is reduced to its
stream of structural tags and texts, in which a part that repeats at once is
folded into one repeated group. The streams of a host are then aligned one
after the other: what only some of them have becomes an optional group, and
texts that differ become slots. The result is a regular expression without
alternatives, the host's wrapper (Crescenzi et al. 2001).

The wrapper tells page furniture from content where markup does not: text that
stays the same on every page is part of the template. Only distinct streams
and small text statistics are grouped by host, never the pages.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.joins import small_side
from careflow.session import materialize
from careflow.sources.tables import read_table

# Elements whose content is never read as text.
_SKIPPED = "script|style|noscript|template|textarea|select|svg|iframe|object|canvas"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements inside a block of text, which neither end it nor count as structure.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_BREAKS = {"br", "hr", "meta", "link", "base", "input", "source", "col"}
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option"}  # the end tag is optional
_FURNITURE = set(
    "ad ads advert advertisement adverts advertising aside banner breadcrumb breadcrumbs button comment comments "
    "consent cookie cookies dialog footer form head menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar".split())
_CONTENT = {"article", "main"}
_WHOLE = _CONTENT | {"html", "body"}  # their classes tell of the page's layout, not of what they hold
_TEXT = "#"
STREAMS = 128  # distinct streams of a host that one task aligns


def repeated_end(shape: str) -> int:
    """Length of the shortest group at the end that also stands right before it, or 0."""
    n = len(shape)
    for size in range(1, min(4, n // 2 + 1)):
        if shape[-size:] == shape[-2 * size:-size]:
            return size
    end, at = shape[-4:], n
    while n >= 8 and (at := shape.rfind(end, 0, at + 3)) >= 0 and 2 * (size := n - 4 - at) <= n:
        if size >= 4 and shape[-size:] == shape[-2 * size:-size]:
            return size
    return 0


def page_stream(html: str) -> tuple[list[str], list[tuple[int, str]]]:
    """A page's folded stream of tokens, and its texts with the place in the
    stream to which each belongs, in page order."""
    tokens: list[str] = []
    texts: list[list] = []
    held: list[str] = []
    letters: dict[str, str] = {}
    shape = ""  # one letter for each token

    def add(token: str) -> None:
        nonlocal shape
        tokens.append(token)
        shape += letters.setdefault(token, chr(0x10000 + len(letters)))
        size = repeated_end(shape)
        if size:
            del tokens[-size:]
            shape = shape[:-size]
            for text in reversed(texts):
                if text[0] < len(tokens):
                    break
                text[0] -= size

    def end_text() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            texts.append([len(tokens), text])
            add(_TEXT)

    at = 0
    for match in _MARKUP.finditer(html):
        held.append(html[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name or name in _INLINE:
            continue
        if name in _BREAKS:
            held.append(" ")
            continue
        end_text()
        if not match[2]:
            labels = " ".join("".join(found) for found in _NAMES.findall(match[4])) if match[4] else ""
            add(f"<{name} {re.sub('[0-9]+', '', labels).lower()}".rstrip())
        elif name not in _SELF_CLOSING:
            add(f"</{name}")
    held.append(html[at:])
    end_text()
    return tokens, [(place, text) for place, text in texts]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - 2 ** 63


def _surroundings(tokens: list[str], layout: bool = False) -> list[tuple[bool, bool, bool]]:
    """For each token: is it inside content markup, inside furniture, and inside
    something whose labels only hint at furniture?

    Furniture is known by its element or by a whole label ("comments"). A label
    that merely contains such a word ("comment-on-war") is a hint inside
    content, and the wrapper decides; around content it counts as furniture. A
    main element is content whatever labels the containers around it have.
    With ``layout``, so is an article.
    """
    stack: list[tuple[str, bool, bool, bool, bool]] = [("", False, False, False, False)]
    out = []
    for token in tokens:
        name, *labels = token.lstrip("</").split(" ")
        if token.startswith("</"):
            if any(open_name == name for open_name, *_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif token != _TEXT:
            while stack[-1][0] in _SELF_CLOSING and name in _SELF_CLOSING | {"h1", "h2", "h3", "div", "section"}:
                stack.pop()
            _, content, furniture, labelled, hinted = stack[-1]
            if name == "main" or (layout and name == "article" and not content):
                labelled = False
            inside = content
            content = content or name in _CONTENT
            # A header inside an article holds its title; elsewhere it is the page's.
            known = _FURNITURE if content else _FURNITURE | {"header"}
            furniture = furniture or name in known
            if name not in _WHOLE:
                part = not known.isdisjoint(re.split("[^a-z]+", " ".join(labels)))
                labelled = labelled or not known.isdisjoint(labels) or (part and not inside)
                hinted = hinted or part
            stack.append((name, content, furniture, labelled, hinted))
        out.append((stack[-1][1], stack[-1][2] or stack[-1][3], stack[-1][4]))
    return out


def infer_wrapper(streams: list[tuple[list[str], list[int | None], int]]) -> tuple[list[list], list[list[int]]]:
    """Align streams of one host, the most common first.

    Each stream comes with a hash per token, of its text or None where that
    varies, and with its number of different pages. Returns the wrapper's nodes
    as [token, optional, hash, pages], where the hash is None if the node's text
    varies within a stream or between streams, and for each stream the node of
    every token.
    """
    nodes: list[list] = []
    order: list[int] = []  # the wrapper's nodes in sequence
    placed = []
    for tokens, hashes, pages in streams:
        places = [-1] * len(tokens)
        sequence: list[int] = []
        now = [nodes[i][0] for i in order]
        for kind, a, b, c, d in SequenceMatcher(None, now, tokens, autojunk=False).get_opcodes():
            if kind == "equal":
                for i, j in zip(range(a, b), range(c, d), strict=True):
                    places[j] = order[i]
                    node = nodes[order[i]]
                    node[2] = node[2] if node[2] == hashes[j] else None
                    node[3] += pages
            else:
                for i in order[a:b]:
                    nodes[i][1] = True
                for j in range(c, d):
                    places[j] = len(nodes)
                    nodes.append([tokens[j], bool(placed), hashes[j], pages])
            sequence += places[c:d] if kind == "equal" else order[a:b] + places[c:d]
        order = sequence
        placed.append(places)
    return nodes, placed


def _content_places(rows: pd.DataFrame) -> pd.DataFrame:
    """Per stream of one host, or of a share of its streams: the places whose text is content."""
    rows = rows.sort_values(["pages", "stream"], ascending=[False, True])
    streams = [s.split("\n") for s in rows["stream"]]
    hashes = []
    for tokens, slots in zip(streams, rows["slots"], strict=True):
        own: list[int | None] = [0] * len(tokens)
        for slot in slots:
            own[slot["place"]] = None if slot["varies"] else slot["hash"]
        hashes.append(own)
    nodes, placed = infer_wrapper(list(zip(streams, hashes, rows["pages"].tolist(), strict=True)))
    several = rows["pages"].sum() > 1
    # What only one page says is its own, even if no other page has a place for it.
    varies = [text is None or pages == 1 for _, _, text, pages in nodes]
    kept = []
    for tokens, places in zip(streams, placed, strict=True):
        # Articles in labelled containers are comments or teasers, unless the page has no others.
        for layout in (False, True):
            around = _surroundings(tokens, layout)
            texts = [i for i, t in enumerate(tokens) if t == _TEXT and not around[i][1]
                     and (varies[places[i]] or not (around[i][2] and several))]
            marked = [i for i in texts if around[i][0]]
            if marked:
                break
        kept.append(marked or [i for i in texts if varies[places[i]] or not several])
    return pd.DataFrame({"__host": rows["__host"], "stream_key": rows["stream_key"], "place": kept})


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Add ``text``, the main text of each page, to all columns but the markup.

    Blocks are joined by one space in page order, with character references
    decoded. A page without main text, or with NULL or empty markup, gets an
    empty text. Pages without a URL are taken as one host. Inside article or
    main elements everything but furniture is content; on pages without such
    markup, content is the text that differs between the host's pages. A block
    whose labels hint at furniture is left out if all pages say the same there.
    Repeated rows each get their text and count as one page for the wrapper.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^/]*//([^/?#]+)", 1))
    read = pages.withColumn("__host", host).withColumn("__html", F.coalesce(F.col(html_col), F.lit("")))

    def summarise(htmls: pd.Series) -> pd.DataFrame:
        rows = []
        for tokens, texts in map(page_stream, htmls):
            by_place: dict[int, list[str]] = {}
            for place, text in texts:
                by_place.setdefault(place, []).append(text)
            stream = "\n".join(tokens)
            rows.append((_hash(stream), stream, _hash("\n".join(text for _, text in texts)),
                         [{"place": p, "hash": _hash("\n".join(t))} for p, t in by_place.items()]))
        return pd.DataFrame(rows, columns=["stream_key", "stream", "said", "slots"])

    def read_texts(htmls: pd.Series) -> pd.DataFrame:
        rows = [(_hash("\n".join(tokens)), [{"place": p, "text": t} for p, t in texts])
                for tokens, texts in map(page_stream, htmls)]
        return pd.DataFrame(rows, columns=["stream_key", "texts"])

    summary = F.pandas_udf(summarise, "stream_key long, stream string, said long, slots array<struct<place:int,hash:long>>")
    seen = materialize(read.select("__host", summary("__html").alias("page")).select("__host", "page.*"))
    key = ["__host", "stream_key"]
    slots = seen.select(*key, F.inline("slots")).groupBy(*key, "place").agg(
        F.min("hash").alias("hash"), (F.min("hash") != F.max("hash")).alias("varies")).groupBy(*key).agg(
        F.collect_list(F.struct("place", "hash", "varies")).alias("slots"))
    # Copies of a page tell nothing about what varies, so they count once.
    streams = seen.groupBy(*key, "said").agg(F.min("stream").alias("stream")).groupBy(*key).agg(
        F.min("stream").alias("stream"), F.count(F.lit(1)).alias("pages")).join(slots, key, "left").withColumn(
        "slots", F.coalesce("slots", F.array().cast("array<struct<place:int,hash:long,varies:boolean>>")))
    # A host with many streams is dealt to several tasks; each still sees enough pages to tell what varies.
    counts = small_side(materialize(streams.groupBy("__host").agg(F.ceil(F.count(F.lit(1)) / STREAMS).alias("shares"))))
    dealt = streams.join(counts, "__host").withColumn("share", F.pmod("stream_key", "shares")).drop("shares")
    content = materialize(dealt.groupBy("__host", "share").applyInPandas(
        _content_places, "__host string, stream_key long, place array<int>"))

    parsed = F.pandas_udf(read_texts, "stream_key long, texts array<struct<place:int,text:string>>")
    kept = [F.col(c) for c in pages.columns if c not in (html_col, "text")]
    found = read.select(*kept, "__host", parsed("__html").alias("__page")).withColumn("stream_key", F.col(
        "__page.stream_key")).join(small_side(content.withColumnRenamed("place", "__places")), key, "left")
    main = F.filter("__page.texts", lambda t: F.array_contains("__places", t["place"]))
    return found.select(*kept, F.array_join(F.transform(main, lambda t: t["text"]), " ").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
