"""Parsing fetched listing pages: download anchors and the 'last extraction' label.

The parse runs in an Arrow-batched pandas UDF with Python's standard ``html.parser``, so each
page is parsed once on an executor and only two small values come back: the page's qualifying
anchor addresses in document order, and the release text of the last matching label.
"""

from __future__ import annotations

import unicodedata
from html.parser import HTMLParser

import pandas as pd
from cnpjlake.executor_code import ship_by_value
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class token of the anchors that point at downloadable files.
LINK_CLASS = "external-link"
# Label of the publisher's release date, before the first ':' of a class-less div.
RELEASE_LABEL = "Data da última extração"

PARSED_PAGE_TYPE = T.StructType([
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("release_text", T.StringType()),
])


class _ListingPageParser(HTMLParser):
    """Collects qualifying anchors and the text of every class-less ``div``.

    Comments are never data; ``script`` and ``style`` bodies are raw text and contribute
    neither anchors nor div text. A div's text includes all nested text.
    """

    def __init__(self, link_class: str) -> None:
        super().__init__(convert_charrefs=True)
        self.link_class = link_class
        self.links: list[str] = []
        self.div_texts: list[list[str]] = []
        self._open_divs: list[int | None] = []
        self._raw_depth = 0

    @staticmethod
    def _first(attrs: list[tuple[str, str | None]], name: str) -> tuple[bool, str | None]:
        for key, value in attrs:
            if key == name:
                return True, value
        return False, None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            has_href, href = self._first(attrs, "href")
            _, classes = self._first(attrs, "class")
            if has_href and classes is not None and self.link_class in classes.split():
                self.links.append(href or "")
        elif tag == "div":
            has_class, _ = self._first(attrs, "class")
            if has_class:
                self._open_divs.append(None)
            else:
                self.div_texts.append([])
                self._open_divs.append(len(self.div_texts) - 1)
        elif tag in ("script", "style"):
            self._raw_depth += 1

    def handle_endtag(self, tag):
        if tag == "div" and self._open_divs:
            self._open_divs.pop()
        elif tag in ("script", "style") and self._raw_depth:
            self._raw_depth -= 1

    def handle_data(self, data):
        if self._raw_depth:
            return
        for index in self._open_divs:
            if index is not None:
                self.div_texts[index].append(data)


def release_text_of(div_texts: list[str], label: str = RELEASE_LABEL) -> str | None:
    """Text between the first and second ':' of the last div whose text before the first ':'
    is exactly ``label`` (compared in NFC), stripped; None when no div matches."""
    wanted = unicodedata.normalize("NFC", label)
    found = None
    for text in div_texts:
        parts = unicodedata.normalize("NFC", text).split(":")
        if parts[0] == wanted:
            found = parts[1].strip() if len(parts) > 1 else ""
    return found


def parse_listing_html(html: str, link_class: str = LINK_CLASS, label: str = RELEASE_LABEL) -> dict:
    parser = _ListingPageParser(link_class)
    parser.feed(html)
    parser.close()
    return {
        "links": parser.links,
        "release_text": release_text_of(["".join(parts) for parts in parser.div_texts], label),
    }


@F.pandas_udf(PARSED_PAGE_TYPE)
def _parse_pages(html: pd.Series) -> pd.DataFrame:
    parsed = [parse_listing_html(h) if h is not None else {"links": None, "release_text": None}
              for h in html]
    return pd.DataFrame(parsed, columns=["links", "release_text"])


def parse_listing_page(html: Column) -> Column:
    """Struct of ``links`` (qualifying anchor hrefs in order) and ``release_text``."""
    return _parse_pages(html)


ship_by_value(__name__)
