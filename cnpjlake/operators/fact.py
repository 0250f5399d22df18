"""The wide establishment fact: establishments enriched with company, partners, tax regime,
municipality names and codes, and two company-size classes.

Plan shape (see ``fact_table``):

1. The two municipality lookups are joined first, broadcast after a size check, so the hot
   municipality costs nothing and no shuffle is needed for them.
2. The three company-level lookups (companies, partner roll-up, tax regime) are left-joined on
   ``(CNPJ_BASICO, salt)``. Cold roots have salt 0; roots with more establishment rows than one
   task should take (a retail chain may own a large share of all establishments) are spread
   over several salts, with their lookup rows copied once per salt. Establishments are
   shuffled once; each lookup once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID, compose_key
from cnpjlake.functions.size import declared_size_label, observed_size_class
from cnpjlake.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_ROWS_PER_TASK,
    checked_broadcasts,
    hot_keys,
    replicate_for_salts,
    salt_hot_rows,
)
from cnpjlake.workspace import checkpoint

# Output column <- source column, in output order. Prefixes: a establishment, b company,
# c partner roll-up, d tax regime, e municipality crosswalk, f municipality names.
FACT_COLUMNS = (
    ("nu_cnpj", None),
    ("nu_cnpj_raiz", "a.CNPJ_BASICO"),
    ("porte_da_empresa", "b.PORTE_DA_EMPRESA"),
    ("nm_porte_obs", None),
    ("nm_porte_receita", None),
    ("nm_identificador_filia_matriz", "a.IDENTIFICADOR"),
    ("nome_fantasia", "a.NOME_FANTASIA"),
    ("razao_social", "b.RAZAO_SOCIAL_NOME_EMPRESARIAL"),
    ("situacao_cadastral", "a.SITUACAO_CADASTRAL"),
    ("cd_motivo_situacao_cadastral", "a.COD_MOTIVO_SITUACAO_CADASTRAL"),
    ("dt_inicio_atividadfe", "a.DT_INICIO_ATIVIDADE"),
    ("cd_cnae_fiscal_principal", "a.COD_CNAE_FISCAL_PRINCIPAL"),
    ("cd_cnae_fiscal_secundaria", "a.COD_CNAE_FISCAL_SECUNDARIA"),
    ("tipo_logradouro", "a.TIPO_DE_LOGRADOURO"),
    ("logradouro", "a.LOGRADOURO"),
    ("numero", "a.NUMERO"),
    ("complemento", "a.COMPLEMENTO"),
    ("bairro", "a.BAIRRO"),
    ("cep", "a.CEP"),
    ("uf", "a.UF"),
    ("cd_mun_rfb", "a.MUNICIPIO"),
    ("nm_mun", "f.DESCRICAO"),
    ("cd_mun_ibg", "e.cd7_ibge"),
    ("ddd_1", "a.DDD_1"),
    ("telefone_1", "a.TELEFONE_1"),
    ("ddd_2", "a.DDD_2"),
    ("telefone_2", "a.TELEFONE_2"),
    ("correio_eletronico", "a.CORREIO_ELETRONICO"),
    ("dt_situacao_cadastral", "a.DT_SITUACAO_CADASTRAL"),
    ("opcao_simples", "d.OPCAO_SIMPLES"),
    ("opcao_mei", "d.OPCAO_MEI"),
    ("nome_socios", "c.NOME_SOCIOS"),
    ("cnpj_cpf_socios", "c.CNPJ_CPF_SOCIOS"),
    ("cd_identificador_socios", "c.COD_IDENTIFICADOR_SOCIOS"),
)
FACT_COLUMN_NAMES = tuple(name for name, _ in FACT_COLUMNS)

_ESTAB_COLUMNS = ("CNPJ_ORDEM", "CNPJ_DV") + tuple(
    src[2:] for _, src in FACT_COLUMNS if src and src.startswith("a.")
)


def _prefixed(df: DataFrame, prefix: str, columns: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(c) for c in keep], *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def rollup_partners(partners: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per company with three sorted, comma-joined lists of distinct partner values.

    Names, tax ids and partner-type codes are deduplicated independently, so positions do not
    line up. NULLs are skipped; a company whose values are all NULL gets an empty string.
    The sets are built with partial aggregation, so a company with a huge partner list is
    deduplicated on the map side before its single output value is assembled.
    """
    def joined(column: str) -> F.Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(column)))

    return partners.groupBy(*scope, COMPANY_KEY).agg(
        joined("NOME_SOCIO").alias("NOME_SOCIOS"),
        joined("CNPJ_CPF_SOCIO").alias("CNPJ_CPF_SOCIOS"),
        joined("COD_IDENTIFICADOR_SOCIO").alias("COD_IDENTIFICADOR_SOCIOS"),
    )


def company_lookups(companies: DataFrame, rollup: DataFrame, tax_regime: DataFrame,
                    scope: tuple[str, ...] = ()) -> list[DataFrame]:
    """The three company-level lookups with prefixed columns; NULL keys dropped (they never match)."""
    b = _prefixed(companies.where(F.col(COMPANY_KEY).isNotNull()), "b",
                  ("RAZAO_SOCIAL_NOME_EMPRESARIAL", "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA"),
                  keep=(*scope, COMPANY_KEY))
    c = _prefixed(rollup.where(F.col(COMPANY_KEY).isNotNull()), "c",
                  ("NOME_SOCIOS", "CNPJ_CPF_SOCIOS", "COD_IDENTIFICADOR_SOCIOS"), keep=(*scope, COMPANY_KEY))
    d = _prefixed(tax_regime.where(F.col(COMPANY_KEY).isNotNull()), "d",
                  ("OPCAO_SIMPLES", "OPCAO_MEI"), keep=(*scope, COMPANY_KEY))
    return [b, c, d]


def join_municipalities(estab: DataFrame, codes: DataFrame, names: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, scope: tuple[str, ...] = ()) -> DataFrame:
    """Add the statistics-office code (``MUNICIPIO = cd_rfb``) and name (``MUNICIPIO = COD``).

    Left joins; duplicate lookup keys multiply rows, NULL or unknown codes give NULLs.
    """
    e = codes.select(F.col("cd_rfb").alias("a_MUNICIPIO"), F.col("cd7_ibge").alias("e_cd7_ibge"))
    f = names.select(*scope, F.col("COD").alias("a_MUNICIPIO"), F.col("DESCRICAO").alias("f_DESCRICAO"))
    e, f = checked_broadcasts([e, f], max_broadcast_rows)
    return estab.join(e, "a_MUNICIPIO", "left").join(f, [*scope, "a_MUNICIPIO"], "left")


def project_fact(joined: DataFrame, carry: tuple[str, ...] = (), scope: tuple[str, ...] = ()) -> DataFrame:
    """Select, rename and order the 34 fact columns from the prefixed join result.

    ``carry`` names establishment columns to append after them as ``_<name>`` (used to keep the
    establishment id next to fact rows that are merged incrementally).
    """
    def src(ref: str) -> F.Column:
        prefix, name = ref.split(".", 1)
        return F.col(f"{prefix}_{name}")

    derived = {
        "nu_cnpj": compose_key(src("a.CNPJ_BASICO"), src("a.CNPJ_ORDEM"), src("a.CNPJ_DV")),
        "nm_porte_obs": observed_size_class(src("b.NATUREZA_JURIDICA"), src("b.PORTE_DA_EMPRESA"),
                                            src("d.OPCAO_SIMPLES"), src("d.OPCAO_MEI")),
        "nm_porte_receita": declared_size_label(src("b.PORTE_DA_EMPRESA")),
    }
    return joined.select(
        *scope,
        *[(derived[name] if ref is None else src(ref)).alias(name) for name, ref in FACT_COLUMNS],
        *[F.col(f"a_{c}").alias(f"_{c}") for c in carry],
    )


def fact_table(
    establishments: DataFrame,
    companies: DataFrame,
    partners: DataFrame,
    tax_regime: DataFrame,
    municipality_codes: DataFrame,
    municipalities: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    scope: tuple[str, ...] = (),
    bucketed: bool = False,
) -> DataFrame:
    """Build the 34-column fact (lazy). Inputs must already have plain column names.

    One row per establishment row and matching row of each lookup; nothing is deduplicated,
    trimmed or re-cased. ``scope`` names columns of all inputs but the municipality codes, such as the
    source: only rows that agree in them meet, and they come first in the result. ``bucketed`` says that the
    four company-level tables are stored in equally many buckets by company (see ``join_in_buckets``).
    """
    return fact_from_rollup(establishments, companies, rollup_partners(partners, scope), tax_regime,
                            municipality_codes, municipalities, rows_per_task, max_broadcast_rows, scope=scope, bucketed=bucketed)


def fact_from_rollup(
    establishments: DataFrame,
    companies: DataFrame,
    rollup: DataFrame,
    tax_regime: DataFrame,
    municipality_codes: DataFrame,
    municipalities: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    carry: tuple[str, ...] = (),
    hot_source: DataFrame | None = None,
    scope: tuple[str, ...] = (),
    bucketed: bool = False,
) -> DataFrame:
    """``fact_table`` with the partner roll-up already computed.

    Hot company roots are counted on ``hot_source`` (default: the establishments). Passing a
    table with at least as many rows per root, such as the raw input of a cleaned one, avoids
    recomputing the cleaning just to count; over-counting only adds salt, never changes rows.
    """
    keys = [*scope, COMPANY_KEY]
    a = establishments.select(
        *keys,
        *[F.col(c).alias(f"a_{c}") for c in _ESTAB_COLUMNS if c != "MUNICIPIO"],
        F.col("MUNICIPIO").alias("a_MUNICIPIO"),
    )
    # Materialised once (it has at most rows / rows_per_task rows), so the four joins below share
    # it instead of each re-aggregating the establishments' key column.
    counted = establishments if hot_source is None else hot_source
    hot = F.broadcast(hot_keys(counted.select(*keys), keys, rows_per_task).transform(checkpoint))
    located = join_municipalities(a, municipality_codes, municipalities, max_broadcast_rows, scope)
    if bucketed:
        return project_fact(join_in_buckets(located, company_lookups(companies, rollup, tax_regime, scope), hot, keys,
                                            by_values=bool(carry) or hot_source is not None), carry, scope)
    joined = salt_hot_rows(located, hot, keys, by_values=bool(carry) or hot_source is not None)
    # All three lookups join on (key, salt), so establishments are shuffled once.
    for lookup in company_lookups(companies, rollup, tax_regime, scope):
        joined = joined.join(replicate_for_salts(lookup, hot, keys), [*keys, "_salt"], "left")
    return project_fact(joined, carry, scope)


def join_in_buckets(rows: DataFrame, lookups: list[DataFrame], hot: DataFrame, keys: list[str], by_values: bool = False) -> DataFrame:
    """Left-join ``lookups`` to ``rows`` on ``keys`` alone, which moves nothing where all are stored in buckets by them.

    A bucket is one task's work, so the rows of ``hot`` keys are joined by themselves, in salted parts;
    ``by_values`` as in ``salt_hot_rows``.
    """
    joined = reduce(lambda left, lookup: left.join(lookup, keys, "left"), lookups, rows.join(hot, keys, "left_anti") if (any_hot := not hot.isEmpty()) else rows)
    if not any_hot:
        return joined
    salted = salt_hot_rows(rows.join(hot, keys, "left_semi"), hot, keys, by_values)
    for lookup in lookups:
        salted = salted.join(replicate_for_salts(lookup.join(hot, keys, "left_semi"), hot, keys), [*keys, "_salt"], "left")
    return joined.unionByName(salted.drop("_salt"))


def latest_versions(df: DataFrame, keys: tuple[str, ...] | list[str], load_col: str = "DATA_CARGA", mark: str | None = None) -> DataFrame:
    """Drop exact repeats, then keep per key only the rows with the greatest load time.

    NULL key parts are equal to each other. Differing rows tied on the greatest load time all
    stay. One aggregation per key collects the key's distinct versions (a partial aggregation,
    so a pile of identical copies collapses on the map side) and keeps those of the latest
    load: a single shuffle, and per-key state bounded by the key's distinct versions. ``mark`` names a
    column that is no part of a version: all rows of a key get the greatest that the key has.
    """
    keys, marks = list(keys), [mark] if mark else []
    rest = [c for c in df.columns if c not in keys + marks]
    versions = df.groupBy(*keys).agg(F.collect_set(F.struct(*[F.col(c) for c in rest])).alias("_v"), *[F.max(c).alias(c) for c in marks])
    newest = F.array_max(F.transform("_v", lambda v: v[load_col]))
    latest = versions.select(*keys, *marks, F.explode(F.filter("_v", lambda v: v[load_col] == newest)).alias("_r"))
    return latest.select(*keys, *marks, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def fact_table_latest(tables: dict[str, DataFrame], rows_per_task: int = DEFAULT_ROWS_PER_TASK, bucketed: bool = False) -> DataFrame:
    """The fact over the latest loaded version of each establishment, company and tax-regime row.

    Every input is first freed of exact repeats; partners and the two municipality lookups get
    nothing else. ``bucketed`` says that the inputs are already dealt out by company, which then serves
    the choice of versions and all joins.
    """
    return fact_from_rollup(
        latest_versions(tables["estabelecimentos"], ESTABLISHMENT_ID),
        latest_versions(tables["empresas"], (COMPANY_KEY,)),
        rollup_partners(tables["socios"].distinct()),
        latest_versions(tables["simples"], (COMPANY_KEY,)),
        tables["municipios_ibge"].distinct(),
        tables["municipios"].distinct(),
        rows_per_task=rows_per_task,
        hot_source=tables["estabelecimentos"],
        bucketed=bucketed,
    )


def classify_company_size(companies: DataFrame, tax_regime: DataFrame) -> DataFrame:
    """Each company row with its observed size class and declared size label.

    Left join on ``CNPJ_BASICO``; repeated tax-regime rows multiply company rows.
    """
    b = companies.select(COMPANY_KEY, "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA")
    d = tax_regime.where(F.col(COMPANY_KEY).isNotNull()).select(COMPANY_KEY, "OPCAO_SIMPLES", "OPCAO_MEI")
    joined = b.join(d, COMPANY_KEY, "left")
    return joined.select(
        COMPANY_KEY, "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA", "OPCAO_SIMPLES", "OPCAO_MEI",
        observed_size_class(F.col("NATUREZA_JURIDICA"), F.col("PORTE_DA_EMPRESA"),
                            F.col("OPCAO_SIMPLES"), F.col("OPCAO_MEI")).alias("nm_porte_obs"),
        declared_size_label(F.col("PORTE_DA_EMPRESA")).alias("nm_porte_receita"),
    )
