"""From fetched listing pages to the manifest of files a page offers.

``parsed_pages`` parses each page once; the other operators work on its output with built-in
functions only. Pages are grouped by ``fetch_id`` (one page's links never exceed a few hundred),
so no operator here shuffles more than a page's own rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.dates import parse_day_month_year_prefix
from cnpjlake.functions.html import parse_listing_page

# Link routing: first case-sensitive substring of the url wins.
GROUP_TOKENS = (("EMPRE", "Empresas"), ("ESTABE", "Estabelecimento"), ("SOCIO", "Socios"))
# Landing name prefix of each file group's numbered shards.
GROUP_NAME_PREFIX = (("Empresas", "RFB_EMPRESAS_"), ("Estabelecimento", "RFB_ESTAB_"), ("Socios", "RFB_SOCIOS_"))
DIMENSIONS_GROUP = "Dimensoes"
FILE_GROUPS = ("Empresas", "Estabelecimento", "Socios", DIMENSIONS_GROUP)
# The seven lookup files: url token and landing name.
DIMENSION_CATALOG = (
    ("PAISCSV", "DIM_RFB_PAIS"),
    ("SIMPLES", "DIM_RFB_SIMPLES_NACIONAL"),
    ("CNAECSV", "DIM_RFB_ATRIBUTOS_CNAE"),
    ("MOTICSV", "DIM_RFB_MOTIVO_SITUACAO"),
    ("MUNICCSV", "DIM_RFB_MUNICIPIOS"),
    ("NATJUCSV", "DIM_RFB_NATU_JUR"),
    ("QUALSCSV", "DIM_RFB_QUALI_SOCIOS"),
)


def _catalog_array() -> F.Column:
    return F.array(*[F.struct(F.lit(t).alias("token"), F.lit(n).alias("name")) for t, n in DIMENSION_CATALOG])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with non-NULL html, each parsed once: adds ``links`` and ``release_text``."""
    return (
        pages.where(F.col("html").isNotNull())
        .withColumn("_parsed", parse_listing_page(F.col("html")))
        .select(*[c for c in pages.columns if c != "html"],
                F.col("_parsed.links").alias("links"), F.col("_parsed.release_text").alias("release_text"))
    )


def extract_links(parsed: DataFrame) -> DataFrame:
    """One row per qualifying anchor: ``fetch_id, source_id, pos, url`` with ``pos`` from 0."""
    return parsed.select("fetch_id", "source_id", F.posexplode("links").alias("pos", "url"))


def extract_release_date(parsed: DataFrame) -> DataFrame:
    """``fetch_id, source_id, release_text, release_date`` for every parsed page."""
    return parsed.select(
        "fetch_id", "source_id", "release_text",
        parse_day_month_year_prefix(F.col("release_text")).alias("release_date"),
    )


def file_group_of(url: F.Column) -> F.Column:
    expr = None
    for token, group in GROUP_TOKENS:
        expr = F.when(url.contains(token), group) if expr is None else expr.when(url.contains(token), group)
    return expr


def route_links(links: DataFrame) -> DataFrame:
    """Adds ``file_group``: Empresas, Estabelecimento, Socios or NULL (a lookup-file candidate)."""
    return links.withColumn("file_group", file_group_of(F.col("url")))


def resolve_dimensions(parsed: DataFrame, routed: DataFrame) -> DataFrame:
    """Seven rows per page: each lookup file's url from the last unrouted link containing its
    token, NULL when none. One link can fill several lookups."""
    matches = (
        routed.where(F.col("file_group").isNull())
        .select("fetch_id", "pos", "url",
                F.explode(F.filter(_catalog_array(), lambda e: F.col("url").contains(e["token"]))).alias("d"))
        .groupBy("fetch_id", F.col("d.name").alias("name"))
        .agg(F.max_by("url", "pos").alias("url"))
    )
    skeleton = parsed.select("fetch_id", "source_id",
                             F.explode(F.array(*[F.lit(n) for _, n in DIMENSION_CATALOG])).alias("name"))
    return skeleton.join(matches, ["fetch_id", "name"], "left").select("fetch_id", "source_id", "name", "url")


def target_path(source_id: F.Column, group: F.Column, name: F.Column) -> F.Column:
    """``landing/<source_id>/RAW/<group>/<name>.zip``."""
    return F.concat(F.lit("landing/"), source_id.cast("string"), F.lit("/RAW/"), group, F.lit("/"), name, F.lit(".zip"))


def build_manifest(routed: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Every file a page offers: numbered shards per group (by page order) plus the seven lookups."""
    prefix = None
    for group, p in GROUP_NAME_PREFIX:
        cond = F.col("file_group") == group
        prefix = F.when(cond, p) if prefix is None else prefix.when(cond, p)
    w = Window.partitionBy("fetch_id", "file_group").orderBy("pos")
    shards = (
        routed.where(F.col("file_group").isNotNull())
        .withColumn("n", F.row_number().over(w) - 1)
        .select("fetch_id", "source_id", "file_group",
                F.concat(prefix, F.col("n").cast("string")).alias("name"), "url")
    )
    dims = dimensions.select("fetch_id", "source_id", F.lit(DIMENSIONS_GROUP).alias("file_group"), "name", "url")
    return shards.unionByName(dims).withColumn(
        "target_path", target_path(F.col("source_id"), F.col("file_group"), F.col("name"))
    )


def count_files(parsed: DataFrame, routed: DataFrame) -> DataFrame:
    """Per page: links per shard group (0 when none) and always 7 lookup files."""
    counts = routed.where(F.col("file_group").isNotNull()).groupBy("fetch_id", "file_group").count()
    skeleton = parsed.select("fetch_id", "source_id",
                             F.explode(F.array(*[F.lit(g) for g, _ in GROUP_NAME_PREFIX])).alias("file_group"))
    shards = skeleton.join(counts, ["fetch_id", "file_group"], "left").select(
        "fetch_id", "source_id", "file_group", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_files"))
    dims = parsed.select("fetch_id", "source_id", F.lit(DIMENSIONS_GROUP).alias("file_group"),
                         F.lit(len(DIMENSION_CATALOG)).cast("bigint").alias("n_files"))
    return shards.unionByName(dims)
