"""Personal data, and the words that give it away.

E-mail and IP addresses, card numbers and phone numbers are found by their form. Over the whole corpus,
the documents that hold a value tell how strongly each of their words reveals it: the pointwise mutual
information of word and value, as a share of the value's own information. How often the word comes with
the value is taken at the lower end of its confidence interval, so few documents count for less but no
value is too rare to be judged. A word is disclosing if even that gives ``MIN_SHARE``. Found values are
replaced by their kind; disclosing words by a general mark, wherever they stand in a document with the
value.

Words and values are exchanged as 64-bit numbers, and counts are summed before that. Words too common
to reveal any value leave before they meet the values, and values that stand in the same documents are
judged as one. Texts meet their spans in one join by document and text.

Defined results: a null text has no spans and stays null; rows that repeat a document are counted
once and all cleaned; a missing ``doc_id`` is a value like others; extra columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import free_name, read
from cnpjlake.workspace import materialize

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone", "term")
MIN_SHARE = 0.9
# The least lower bound, however large the corpus is. One document alone never shows that a word discloses a value.
LEAST_TOGETHER = 0.4
# Standard deviations between a frequency and its lower bound: one-sided confidence of 94.5%.
DEVIATIONS = 1.6
COUNTS_IN_MEMORY = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs keep long numbers linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses: each domain with all that can belong to it on its left."""
    spans, free = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, m.end()))
            free = m.end()
    return spans


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all values found by form, by kind and start."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int]]:
    """``(word, start, end)`` of all words outside the found values."""
    taken = bytearray(len(text))
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    for m in _WORD.finditer(text):
        if taken.find(1, *m.span()) < 0:
            yield m[0].lower(), *m.span()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of the task's documents each word stands, each document taken ``times``."""
    def counted() -> pd.DataFrame:
        return pd.DataFrame({"term": pd.Series(map(_number, counts), dtype="int64"), "n": pd.Series(counts.values(), dtype="int64")})

    counts: Counter[str] = Counter()
    for batch in batches:
        for text, times in zip(batch["text"], batch["times"]):
            spans = personal_spans(text or "")
            found = {word for word, _, _ in words(text, spans)} if spans else {word.lower() for word in set(_WORD.findall(text or ""))}
            counts.update(found if times == 1 else dict.fromkeys(found, times))
            if len(counts) > COUNTS_IN_MEMORY:
                yield counted()
                counts.clear()
    yield counted()


def word_places(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, list[tuple[int, int]]]]:
    """``(term, places)`` for each word outside the found values."""
    places: dict[str, list[tuple[int, int]]] = {}
    for word, start, end in words(text, spans):
        places.setdefault(word, []).append((start, end))
    return [(_number(word), where) for word, where in places.items()]


def _longs(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


_WORDS = T.StructType([T.StructField("term", T.LongType()), T.StructField("places", T.ArrayType(_longs("start", "end")))])


@F.pandas_udf(T.StructType([T.StructField("spans", T.ArrayType(_longs("kind", "start", "end"))), T.StructField("held", T.ArrayType(T.LongType())),
                            T.StructField("words", T.ArrayType(_WORDS))]))
def _scan(texts: pd.Series) -> pd.DataFrame:
    found = [personal_spans(text or "") for text in texts]
    return pd.DataFrame({"spans": found, "held": [sorted({_number(text[start:end].lower()) for _, start, end in spans}) for text, spans in zip(texts, found)],
                         "words": [word_places(text, spans) if spans else [] for text, spans in zip(texts, found)]})


_scan = _scan.asNondeterministic()


def _key() -> Column:
    return F.xxhash64("doc_id", "text_hash")


def word_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``term, n_term``: in how many documents each word stands, repeated rows counted once."""
    repeated = materialize(found.groupBy(_key().alias("doc")).agg(F.count("*").alias("rows")).where("rows > 1"), "private")
    # Every row counts; what repeated rows add is then taken off again.
    surplus = (docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("doc"), "text").join(repeated, "doc")
               .dropDuplicates(["doc"]).select("text", (1 - F.col("rows")).alias("times")))
    return (docs.select("text", F.lit(1).cast("long").alias("times")).unionByName(surplus)
            .mapInPandas(_count_words, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term")))


def lowest_share(both: Column, n: Column) -> Column:
    """The lower end of Wilson's confidence interval for ``both`` out of ``n``."""
    share, z = both / n, DEVIATIONS
    return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc, places`` of the words that reveal a value of their document."""
    n_docs = found.agg(F.count_distinct(_key())).first()[0]
    held = found.select(_key().alias("doc"), F.explode("held").alias("value")).distinct()
    holders = held.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor("doc").alias("holders"))
    values = materialize(held.join(holders, "value").select("doc", "holders", "n_value").distinct(), "private")
    # No word in more documents than this can reach the share, even if it stands with the value in all of the value's.
    most = lambda n_value: F.pow(n_value, F.lit(MIN_SHARE)) * n_docs ** (1 - MIN_SHARE) + 1e-6
    commonest = values.agg(F.max("n_value")).first()[0] or 0
    rare = word_documents(docs, found).where(F.col("n_term") <= most(F.lit(commonest)))
    candidates = materialize(found.select(_key().alias("doc"), F.inline("words")).join(rare, "term").dropDuplicates(["doc", "term"]), "private")
    pairs = candidates.join(values, "doc").where(F.col("n_term") <= most(F.col("n_value")))
    information = F.log(n_docs / F.col("n_value"))
    together = lowest_share(F.col("both"), F.col("n_term"))
    mutual = F.log(together) + information
    disclosing = (pairs.groupBy("holders", "n_value", "term", "n_term").agg(F.count("*").alias("both"))
                  .where((information > 0) & (together >= LEAST_TOGETHER) & (mutual >= MIN_SHARE * information)).select("holders", "n_value", "term"))
    return (pairs.join(disclosing, ["holders", "n_value", "term"]).dropDuplicates(["doc", "term"])
            .groupBy("doc").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("places")))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, base, spans`` for each row of ``docs``; the spans include disclosing words."""
    found = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _scan("text").alias("f"))
                        .select("doc_id", "text_hash", "f.*"), "private")
    terms = F.transform("places", lambda p: F.struct(F.lit(len(KINDS) - 1).cast("long").alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    return (found.select("doc_id", "text_hash", "spans", _key().alias("doc")).join(disclosing_words(docs, found), "doc", "left")
            .select("doc_id", "text_hash", F.col("spans").alias("base"),
                    F.when(F.col("places").isNull(), F.col("spans")).otherwise(F.concat("spans", terms)).alias("spans")))


def hide(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one, of the first."""
    parts, free = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans):
        if start >= free:
            parts += [text[free:start], f"[{KINDS[kind].upper()}]"]
        free = max(free, -end)
    return "".join(parts) + text[free:]


@F.pandas_udf(T.StringType())
def _hide(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([text if text is None or found is None else hide(text, [(s["kind"], s["start"], s["end"]) for s in found])
                      for text, found in zip(texts, spans)])


def sanitize(docs: DataFrame) -> DataFrame:
    """All documents, with personal data and disclosing words replaced in ``text``."""
    spans, text_hash = free_name(docs, "_spans"), free_name(docs, "_text_hash")
    found = materialize(private_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
                        .select(F.xxhash64("doc_id", "text_hash").alias(text_hash), F.col("spans").alias(spans)), "private")
    return (docs.withColumn(text_hash, F.xxhash64("doc_id", F.xxhash64("text"))).join(found, text_hash, "left")
            .withColumn("text", _hide("text", spans)).select(*docs.columns))


def _listed(spans: str):
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"].cast("int")), s["start"], s["end"])), ",")


def privacy_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the personal data it holds and where."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return (private_spans(read(spark, root, "documents"))
            .select("doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])],
                    F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")))
