"""Main text of web pages, by wrappers inferred from the pages of a site.

A wrapper is a regular expression over tags without alternatives: a template with text slots, optional
parts and repeated groups. It starts as one page and is aligned with the site's other pages in turn.
Where a text differs, a slot takes its place; an element that only some pages have becomes optional;
siblings that come back form a repeated group. Wrappers align with each other just like pages, so each
task folds its pages into one wrapper per site and only those are exchanged, which splits large sites.

The wrapper tells which parts stand beside a site's articles. From the top it goes down to the element that
holds most of the text; what lies next to that way and reads the same on all pages that have it is left out,
while parts whose text varies stay. Menus, notices, adverts, forms, comments and the like are left out
everywhere; where only a class, id or role says so, unless the element holds most of the site's text. Blocks are joined by line breaks.

Defined results: a null html or one without text gives an empty text; pages without a url form one
site; broken markup is closed as browsers do it, roughly; the text of elements nested deeper
than ``DEEPEST`` levels belongs to the last one above, on lines of its own; repeated rows and extra columns do no harm.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import read
from cnpjlake.workspace import materialize

ship_by_value(__name__)

DEEPEST = 40
LONGEST_FIXED_TEXT = 60

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|[^<]+|<""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "noscript", "textarea", "title", "iframe", "template")}
# Elements that begin and end a block of text; all others run on in the line.
_BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr
    blockquote pre figure figcaption hr address details summary center fieldset nav header footer aside form dialog menu""".split())
_HOLDERS = frozenset("html body main article section div center table tbody tr td".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes an open one of its group, up to the element that may hold them.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "option": "option"}
_CLOSES |= {name: "p" for name in ("article section div h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre form nav header footer aside main".split())}
_STOPS = frozenset("html body article section div ul ol dl table td th blockquote form nav header footer aside main".split())
_ASIDE_TAGS = frozenset("head nav header footer aside form script style noscript textarea title iframe template button select dialog menu svg object canvas".split())
_ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising banner sponsor sponsored promo menu nav navbar navigation breadcrumb breadcrumbs
    header masthead footer sidebar aside widget cookie cookies consent notice alert popup modal overlay newsletter subscribe share sharing
    social related recommended comment comments reply replies disqus search login signup complementary contentinfo""".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NEVER_ASIDE = frozenset("html body main article".split()) | _HEADINGS


def is_hidden(attributes: str) -> bool:
    """Whether an element has the ``hidden`` attribute or a style that does not show it."""
    return any(name.lower() == "hidden" or name.lower() == "style" and _NOT_SHOWN.search(value) is not None
               for name, value in _ATTRIBUTE.findall(attributes))


class Element:
    """An element of a page: its tag with class and id, whether it is beside the text or only named so, and its content."""

    __slots__ = ("tag", "name", "aside", "named_aside", "content")

    def __init__(self, tag: str, attributes: str = ""):
        names = sorted({word for _, value in _NAMED.findall(attributes) for word in value.strip("\"'").lower().split()}) if attributes else []
        self.tag = tag
        self.name = ".".join([tag, *(re.sub(r"\d+", "", word) for word in names)])
        self.aside = tag in _ASIDE_TAGS or bool(attributes and is_hidden(attributes))
        self.named_aside = tag not in _NEVER_ASIDE and any(part in _ASIDE_NAMES for word in names for part in re.split(r"[-_:\d]+", word))
        self.content: list[Element | str] = []


def parse(html: str) -> Element:
    """The page as a tree of blocks and special elements, with the text between them."""
    root = Element("html")
    open_elements, at = [root], 0
    open_tags = Counter(["html"])

    def close(i: int) -> None:
        open_tags.subtract(element.tag for element in open_elements[i:])
        if i >= DEEPEST:
            open_elements[i].content.append(Element("hr"))
        del open_elements[i:]

    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                open_elements[-1].content.append(token[0])
            continue
        tag = tag.lower()
        if closing:
            for i in range(len(open_elements) - 1, 0, -1) if open_tags[tag] else ():
                if open_elements[i].tag == tag:
                    close(i)
                    break
            continue
        if tag in ("html", "body") and open_tags[tag]:
            continue
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in ("br", "td", "th"):
            open_elements[-1].content.append(" ")
        for i in range(len(open_elements) - 1, 0, -1) if tag in _CLOSES else ():
            if open_elements[i].tag in _CLOSES[tag].split():
                close(i)
                break
            if open_elements[i].tag in _STOPS:
                break
        element = Element(tag, attributes)
        if tag in _VOID:
            if tag == "hr":
                open_elements[-1].content.append(element)
        elif tag in _BLOCKS or element.aside or element.named_aside or tag == "td":
            # At full depth a name decides by itself.
            element.aside |= element.named_aside and len(open_elements) >= DEEPEST
            holder = _holder(open_elements, tag)
            if len(open_elements) < DEEPEST or element.aside:
                holder.content.append(element)
            else:
                # Too deep for a level of its own: its content goes to the element above, after a break.
                element.content = holder.content
                element.content.append(Element("hr"))
            open_elements.append(element)
            open_tags[tag] += 1
    return root


def _holder(open_elements: list[Element], tag: str) -> Element:
    """The element that a new one belongs to: an article keeps its heading where a header element holds it."""
    for i in range(len(open_elements) - 1, 0, -1) if tag in _HEADINGS else ():
        if open_elements[i].tag == "header" and open_elements[i - 1].tag == "article":
            return open_elements[i - 1]
        if open_elements[i].aside or open_elements[i].named_aside:
            break
    return open_elements[-1]


def _digest(*texts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(texts))


def template(element: Element) -> dict:
    """The wrapper of a single element: ``name``, ``mass`` of its text, ``parts`` by name in order.

    ``pages`` counts the pages that have it; ``same`` stands for its text as long as that is the same on all.
    """
    parts: dict[str, dict] = {}
    for item in element.content:
        if isinstance(item, str):
            text = " ".join(item.split())
            if not text:
                continue
            part = {"name": "#text", "mass": len(text), "pages": 1, "same": _digest(text),
                    "text": text if len(text) <= LONGEST_FIXED_TEXT else None}
        elif item.aside:
            part = {"name": item.name, "mass": 0, "pages": 1, "same": 0, "parts": {}}
        else:
            part = template(item) | ({"aside": True} if item.named_aside else {})
        known = parts.get(part["name"])
        if known is None:
            parts[part["name"]] = part
        else:
            names = list(parts)
            parts[part["name"]] = align(known, part) | {"pages": 1, "same": _digest(known["same"], part["same"])}
            for name in names[names.index(part["name"]):]:
                parts[name]["again"] = True
    return {"name": element.name, "tag": element.tag, "mass": sum(p["mass"] for p in parts.values()), "pages": 1,
            "same": _digest(*[p["same"] for p in parts.values() if p["mass"]]), "parts": parts}


def align(a: dict, b: dict) -> dict:
    """One wrapper that matches all that either of two wrappers of the same name matches."""
    merged = a | {"mass": a["mass"] + b["mass"], "pages": a["pages"] + b["pages"], "same": a["same"] if a["same"] == b["same"] else None} | {flag: True for flag in ("again", "maybe") if a.get(flag) or b.get(flag)}
    if "text" in a:
        return merged | {"text": a["text"] if a["text"] == b["text"] else None}
    names = list(a["parts"])
    place = 0
    for name in b["parts"]:
        if name in a["parts"]:
            place = names.index(name) + 1
        else:
            names.insert(place, name)
            place += 1
    merged["parts"] = {name: align(a["parts"][name], b["parts"][name]) if name in a["parts"] and name in b["parts"]
                       else (a["parts"].get(name) or b["parts"][name]) | {"maybe": True} for name in names}
    return merged


def expression(wrapper: dict) -> str:
    """The wrapper as a regular expression over tags; ``#text`` is a slot."""
    if "text" in wrapper:
        return wrapper["text"] and re.escape(wrapper["text"]) or "#text"
    written, group = "", []
    for part in [*wrapper["parts"].values(), {}]:
        if group and not part.get("again"):
            written += f"({''.join(group)})+"
            group = []
        if part:
            one = f"({expression(part)})?" if part.get("maybe") else expression(part)
            if part.get("again"):
                group.append(one)
            else:
                written += one
    return f"<{wrapper['name']}>{written}</{wrapper['name'].split('.')[0]}>"


def named_asides(wrapper: dict, most: float, at: str = "") -> Iterator[str]:
    """The paths of the parts that are named as beside the text and hold no more than ``most`` of it."""
    for part in wrapper.get("parts", {}).values():
        path = f"{at}/{part['name']}"
        if part.get("aside") and part["mass"] <= most:
            yield path
        else:
            yield from named_asides(part, most, path)


def parts_beside(wrapper: dict) -> list[str]:
    """The paths of all parts to leave out."""
    return sorted({*named_asides(wrapper, wrapper["mass"] / 2), *repeated_parts(wrapper)})


def repeated_parts(wrapper: dict) -> list[str]:
    """The paths of the parts beside the articles that read the same on all pages that have them."""
    paths, at = [], ""
    while wrapper.get("tag") != "article":
        parts = [p for p in wrapper["parts"].values() if p["mass"] and p.get("tag") in _HOLDERS]
        best = max(parts, key=lambda p: (p["tag"] in ("article", "main"), p["mass"]), default=None)
        # Where the articles are all the same too, the pages are copies and tell nothing.
        if best is None or best["same"] is not None or best["tag"] not in ("article", "main") and best["mass"] < 0.7 * wrapper["mass"]:
            break
        paths += [f"{at}/{p['name']}" for p in wrapper["parts"].values() if p is not best and p["mass"] and p["pages"] > 1 and p["same"] is not None]
        at += f"/{best['name']}"
        wrapper = best
    return paths


def blocks(element: Element, left_out: frozenset[str] = frozenset(), at: str = "") -> Iterator[str]:
    """The text of an element by blocks, without what is beside the text and the parts at ``left_out``."""
    line: list[str] = []
    for item in element.content:
        if isinstance(item, str):
            if not left_out or f"{at}/#text" not in left_out:
                line.append(item)
        elif not item.aside:
            path = f"{at}/{item.name}" if left_out else ""
            if path in left_out:
                inner = iter(())
            else:
                inner = blocks(item, left_out, path)
            if item.tag in _BLOCKS:
                yield "".join(line)
                line = []
                yield from inner
            else:
                line.append("\n".join(inner))
    yield "".join(line)


def main_text(html: str, left_out: list[str]) -> str:
    """The text of the page without the parts at the given paths."""
    texts = (" ".join(entities.unescape(block).split()) for block in blocks(parse(html), frozenset(left_out)))
    return "\n".join(filter(None, texts))


def host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"//([^/?#]*)", 1))


def _fold_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each site of the task's pages."""
    wrappers: dict[str, dict] = {}
    for batch in batches:
        for site, html in zip(batch["host"], batch["html"]):
            own = template(parse(html or ""))
            wrappers[site] = align(wrappers[site], own) if site in wrappers else own
    yield pd.DataFrame({"host": list(wrappers), "wrapper": list(map(json.dumps, wrappers.values()))}, dtype="object")


def _join_wrappers(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from those of several tasks."""
    whole = None
    for text in sorted(rows["wrapper"]):
        whole = json.loads(text) if whole is None else align(whole, json.loads(text))
    return pd.DataFrame({"host": rows["host"][:1], "wrapper": json.dumps(whole), "expression": expression(whole), "left_out": [parts_beside(whole)]})


def _text_fields(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.StringType()) for name in names]


def site_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, expression, left_out``: the template of each site and the parts beside its articles."""
    partial = pages.select(host("url").alias("host"), "html").mapInPandas(_fold_pages, T.StructType(_text_fields("host", "wrapper")))
    return partial.groupBy("host").applyInPandas(_join_wrappers, T.StructType(
        [*_text_fields("host", "wrapper", "expression"), T.StructField("left_out", T.ArrayType(T.StringType()))]))


@F.pandas_udf(T.StringType())
def _main_text(pages: pd.Series, left_out: pd.Series) -> pd.Series:
    return pd.Series([main_text(html or "", [] if path is None else list(path)) for html, path in zip(pages, left_out)], dtype="object")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each page."""
    beside = materialize(site_wrappers(pages).select("host", "left_out"), "wrappers")
    return (pages.select("page_id", "url", "html", host("url").alias("host")).join(beside, "host", "left")
            .select("page_id", "url", _main_text("html", "left_out").alias("text")))


def text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_texts(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
