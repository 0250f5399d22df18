"""Data-quality reports over the registry inputs: schema checks, duplicates, join coverage,
key multiplicity, municipality codes, text dates, load completeness and activity codes.

Every report reads each table in one pass where it can and aggregates before joining, so a
hot key (a municipality with a tenth of all rows, a retail chain) is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.functions.dates import is_zero_placeholder, parse_yyyymmdd, utc_date
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID
from cnpjlake.operators.establishments import secondary_codes
from cnpjlake.operators.joins import checked_broadcast
from cnpjlake.sources.registry import FACT_INPUT_COLUMNS, column_presence

# Key of each registry table for duplicate checks.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "estabelecimentos": ESTABLISHMENT_ID,
    "empresas": (COMPANY_KEY,),
    "socios": (COMPANY_KEY, "CNPJ_CPF_SOCIO", "NOME_SOCIO"),
    "simples": (COMPANY_KEY,),
    "municipios": ("COD",),
    "municipios_ibge": ("cd_rfb",),
    "cnaes": ("COD",),
}
# Text date columns of the registry, per table.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "estabelecimentos": ("DT_SITUACAO_CADASTRAL", "DT_INICIO_ATIVIDADE"),
    "socios": ("DATA_ENTRADA_SOCIEDADE",),
    "simples": ("DATA_OPCAO_SIMPLES", "DATA_EXCLUSAO_SIMPLES", "DATA_OPCAO_MEI", "DATA_EXCLUSAO_MEI"),
}


def _actual_name(df: DataFrame, column: str) -> str | None:
    import unicodedata

    wanted = {unicodedata.normalize("NFC", column)}
    if column == "COD_CNAE_FISCAL_SECUNDARIA":
        wanted.add(unicodedata.normalize("NFC", "COD_CNAE_FISCAL_SECUNDÁRIA"))
    for name in df.columns:
        if unicodedata.normalize("NFC", name) in wanted:
            return name
    return None


def validate_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact input and required column: presence, text type, rows, NULLs, empties.

    Each table is scanned once, with all its counters in a single aggregation.
    """
    parts = []
    for table, required in FACT_INPUT_COLUMNS.items():
        df = tables[table]
        presence = column_presence(df, required)
        aggs = [F.count("*").alias("n_rows")]
        for i, column in enumerate(required):
            actual = _actual_name(df, column)
            if actual is None:
                continue
            c = F.col(f"`{actual}`")
            aggs.append(F.count(F.when(c.isNull(), True)).alias(f"null_{i}"))
            aggs.append(F.count(F.when(c.cast("string") == "", True)).alias(f"empty_{i}"))
        counts = df.agg(*aggs)
        rows = []
        for i, column in enumerate(required):
            dtype = presence[column]
            present = dtype is not None
            rows.append(F.struct(
                F.lit(column).alias("column_name"),
                F.lit(present).alias("present"),
                F.lit(isinstance(dtype, T.StringType)).alias("is_string"),
                (F.col(f"null_{i}") if present else F.lit(None).cast("bigint")).alias("n_null"),
                (F.col(f"empty_{i}") if present else F.lit(None).cast("bigint")).alias("n_empty"),
            ))
        parts.append(counts.select(F.lit(table).alias("table_name"), "n_rows", F.explode(F.array(*rows)).alias("r"))
                     .select("table_name", "r.column_name", "r.present", "r.is_string", "n_rows", "r.n_null", "r.n_empty"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_profile(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, keys, keys on two or more rows and keys on two or more distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_distinct"))
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct_rows"),
        F.count("*").alias("n_keys"),
        F.count(F.when(F.col("_rows") >= 2, True)).alias("n_repeated_keys"),
        F.count(F.when(F.col("_distinct") >= 2, True)).alias("n_conflicting_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_profile(tables[t], t, keys) for t, keys in TABLE_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      F.coalesce("n_distinct_rows", F.lit(0)).alias("n_distinct_rows"),
                      "n_keys", "n_repeated_keys", "n_conflicting_keys")


def _coverage(estab_counts: DataFrame, estab_key: str, lookup_counts: DataFrame, name: str) -> DataFrame:
    joined = estab_counts.join(lookup_counts, estab_counts[estab_key] == lookup_counts["_key"], "left")
    matched = F.col("_lk").isNotNull()
    return joined.agg(
        F.sum(F.when(matched, F.col("_n")).otherwise(0)).cast("bigint").alias("n_matched"),
        F.sum(F.when(matched, 0).otherwise(F.col("_n"))).cast("bigint").alias("n_unmatched"),
        F.sum(F.col("_n") * F.coalesce(F.col("_lk"), F.lit(1))).cast("bigint").alias("n_fact_rows"),
    ).select(F.lit(name).alias("lookup"), "n_matched", "n_unmatched", "n_fact_rows")


def join_lookup_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each of the fact's five lookups: establishment rows matched, unmatched, and fact rows.

    Establishments are first counted per key value, so the joins see one row per key.
    """
    estab = tables["estabelecimentos"]
    by_company = estab.groupBy(F.col(COMPANY_KEY).alias("k")).agg(F.count("*").alias("_n"))
    by_municipality = estab.groupBy(F.col("MUNICIPIO").alias("k")).agg(F.count("*").alias("_n"))

    def counts(df: DataFrame, key: str, unique: bool = False) -> DataFrame:
        grouped = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
        return grouped.agg((F.lit(1) if unique else F.count("*")).cast("bigint").alias("_lk"))

    parts = [
        _coverage(by_company, "k", counts(tables["empresas"], COMPANY_KEY), "empresas"),
        _coverage(by_company, "k", counts(tables["socios"], COMPANY_KEY, unique=True), "socios"),
        _coverage(by_company, "k", counts(tables["simples"], COMPANY_KEY), "simples"),
        _coverage(by_municipality, "k", counts(tables["municipios_ibge"], "cd_rfb"), "municipios_ibge"),
        _coverage(by_municipality, "k", counts(tables["municipios"], "COD"), "municipios"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lookup_key_multiplicity(tables: Mapping[str, DataFrame]) -> DataFrame:
    estab = tables["estabelecimentos"]
    by_company = estab.groupBy(F.col(COMPANY_KEY).alias("key_value")).agg(F.count("*").alias("_e"))
    by_municipality = estab.groupBy(F.col("MUNICIPIO").alias("key_value")).agg(F.count("*").alias("_e"))
    specs = (("empresas", COMPANY_KEY, by_company), ("simples", COMPANY_KEY, by_company),
             ("municipios_ibge", "cd_rfb", by_municipality), ("municipios", "COD", by_municipality))
    parts = []
    for name, key, estab_counts in specs:
        df = tables[name]
        per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("_n"))
        per_key = (per_row.groupBy(F.col(key).alias("key_value"))
                   .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
                   .where(F.col("n_rows") >= 2))
        parts.append(per_key.join(estab_counts, "key_value", "left").select(
            F.lit(name).alias("lookup"), "key_value", "n_rows", "n_distinct_rows",
            F.coalesce(F.col("_e"), F.lit(0)).cast("bigint").alias("n_establishment_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def municipality_code_gaps(estab: DataFrame, names: DataFrame, crosswalk: DataFrame) -> DataFrame:
    used = estab.where(F.col("MUNICIPIO").isNotNull()).groupBy(F.col("MUNICIPIO").alias("code")).agg(
        F.count("*").alias("n_establishment_rows"))
    in_names = names.where(F.col("COD").isNotNull()).select(F.col("COD").alias("code")).distinct() \
        .withColumn("in_names", F.lit(True))
    in_crosswalk = crosswalk.where(F.col("cd_rfb").isNotNull()).select(F.col("cd_rfb").alias("code")).distinct() \
        .withColumn("in_crosswalk", F.lit(True))
    codes = (used.select("code").unionByName(in_names.select("code"))
             .unionByName(in_crosswalk.select("code")).distinct())
    return (codes.join(in_names, "code", "left").join(in_crosswalk, "code", "left").join(used, "code", "left")
            .select("code", F.coalesce("in_names", F.lit(False)).alias("in_names"),
                    F.coalesce("in_crosswalk", F.lit(False)).alias("in_crosswalk"),
                    F.coalesce("n_establishment_rows", F.lit(0)).cast("bigint").alias("n_establishment_rows"))
            .where(~F.col("in_names") | ~F.col("in_crosswalk")))


def municipality_uf_mismatch(estab: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Establishment/crosswalk pairs (on MUNICIPIO = cd_rfb) whose state is NULL or differs.

    Establishments are counted per (MUNICIPIO, UF) first; the crosswalk, a fixed-size
    lookup, is broadcast after a size check.
    """
    per_pair = estab.where(F.col("MUNICIPIO").isNotNull()).groupBy("MUNICIPIO", "UF").agg(F.count("*").alias("_n"))
    cw = checked_broadcast(crosswalk.select(F.col("cd_rfb").alias("MUNICIPIO"), "sg_uf"))
    return (per_pair.join(cw, "MUNICIPIO")
            .where(F.col("UF").isNull() | ~F.col("UF").eqNullSafe(F.col("sg_uf")))
            .groupBy("MUNICIPIO", "UF", "sg_uf").agg(F.sum("_n").cast("bigint").alias("n_rows")))


def _date_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    load_day = utc_date(F.col("DATA_CARGA"))
    aggs: list[Column] = [F.count("*").alias("n_rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        d = parse_yyyymmdd(c)
        empty = c.isNull() | (c == "")
        zero = ~empty & is_zero_placeholder(c)
        aggs += [
            F.count(F.when(empty, True)).alias(f"null_{i}"),
            F.count(F.when(zero, True)).alias(f"zero_{i}"),
            F.count(d).alias(f"valid_{i}"),
            F.count(F.when(~empty & ~zero & d.isNull(), True)).alias(f"invalid_{i}"),
            F.count(F.when(d > load_day, True)).alias(f"after_{i}"),
        ]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"null_{i}").alias("n_null"),
                     F.col(f"zero_{i}").alias("n_zero"), F.col(f"valid_{i}").alias("n_valid"),
                     F.col(f"invalid_{i}").alias("n_invalid"), F.col(f"after_{i}").alias("n_after_load"))
            for i, name in enumerate(columns)]
    return counts.select(F.lit(table).alias("table_name"), "n_rows", F.explode(F.array(*rows)).alias("r")).select(
        "table_name", "r.column_name", "n_rows", "r.n_null", "r.n_zero", "r.n_valid", "r.n_invalid", "r.n_after_load")


def registry_date_validity(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [_date_profile(tables[t], t, cols) for t, cols in DATE_COLUMNS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_file_breakdown(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for table in ("estabelecimentos", "empresas", "socios"):
        df = tables[table]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        parts.append(per_row.groupBy("ARQUIVO_ORIGEM", utc_date(F.col("DATA_CARGA")).alias("load_day")).agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            F.count_distinct(COMPANY_KEY).alias("n_keys"),
        ).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def activity_code_coverage(estab: DataFrame, activities: DataFrame) -> DataFrame:
    main = estab.where(F.col("COD_CNAE_FISCAL_PRINCIPAL").isNotNull()).select(
        F.col("COD_CNAE_FISCAL_PRINCIPAL").alias("code"), F.lit(1).alias("p"), F.lit(0).alias("s"))
    secondary = estab.select(
        F.explode(F.array_distinct(secondary_codes(F.col("COD_CNAE_FISCAL_SECUNDARIA")))).alias("code"),
        F.lit(0).alias("p"), F.lit(1).alias("s"))
    counts = main.unionByName(secondary).groupBy("code").agg(
        F.sum("p").cast("bigint").alias("n_principal"), F.sum("s").cast("bigint").alias("n_secondary"))
    catalog = checked_broadcast(activities.select(F.col("COD").alias("code")).distinct()
                                .withColumn("in_catalog", F.lit(True)))
    return counts.join(catalog, "code", "left").select(
        "code", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "n_principal", "n_secondary")


def fact_coverage_by_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per establishment load day and fact lookup: establishment rows, and how many of them find
    a matching lookup key. A load whose match rate drops is likely partial.

    Establishments are first counted per (day, key), so each join sees one row per key and day.
    """
    estab = tables["estabelecimentos"]
    day = utc_date(F.col("DATA_CARGA")).alias("load_day")
    by_company = estab.groupBy(day, F.col(COMPANY_KEY).alias("k")).agg(F.count("*").alias("_n"))
    by_municipality = estab.groupBy(day, F.col("MUNICIPIO").alias("k")).agg(F.count("*").alias("_n"))
    specs = (("empresas", COMPANY_KEY, by_company), ("socios", COMPANY_KEY, by_company),
             ("simples", COMPANY_KEY, by_company), ("municipios_ibge", "cd_rfb", by_municipality),
             ("municipios", "COD", by_municipality))
    parts = []
    for name, key, counts in specs:
        keys = tables[name].where(F.col(key).isNotNull()).select(F.col(key).alias("k")).distinct() \
            .withColumn("_hit", F.lit(True))
        joined = counts.join(keys, "k", "left")
        parts.append(joined.groupBy("load_day").agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_matched"),
        ).select("load_day", F.lit(name).alias("lookup"), "n_rows", "n_matched",
                 (F.col("n_rows") - F.col("n_matched")).alias("n_unmatched")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
