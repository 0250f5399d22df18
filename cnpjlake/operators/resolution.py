"""Entity resolution without pair enumeration: partners across companies and establishments
that are likely the same place.

Every record gets a few blocking keys (exact after normalisation, or tolerant forms such as
sorted words and consonant skeletons). Records sharing any key are linked through the key, and
the clusters are the connected components of the record-key graph. Work grows with
records x keys, never with the square of a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.keys import ESTABLISHMENT_ID
from cnpjlake.functions.text import consonant_skeleton, email_ok, fold_text, phone_ok, sorted_tokens, strip_ws
from cnpjlake.operators.components import cluster_by_keys
from cnpjlake.operators.establishments import current_establishments

# Masked personal ids keep six middle digits; these values carry no identity.
UNINFORMATIVE_ID_DIGITS = ("000000", "999999")
PARTNER_ROW = ("CNPJ_BASICO", "COD_IDENTIFICADOR_SOCIO", "CNPJ_CPF_SOCIO", "NOME_SOCIO", "PAIS")
# Street-type spellings and their canonical form.
STREET_TYPES = (
    ("R", "RUA"), ("RUA", "RUA"), ("AV", "AVENIDA"), ("AVENIDA", "AVENIDA"), ("PCA", "PRACA"),
    ("PRACA", "PRACA"), ("TV", "TRAVESSA"), ("TRAVESSA", "TRAVESSA"), ("AL", "ALAMEDA"),
    ("ALAMEDA", "ALAMEDA"), ("EST", "ESTRADA"), ("ESTRADA", "ESTRADA"), ("ROD", "RODOVIA"),
    ("RODOVIA", "RODOVIA"),
)


def _key(*parts: Column) -> Column:
    """Concatenate key parts; NULL when any part is NULL."""
    return F.concat(*[p if i == 0 else F.concat(F.lit("|"), p) for i, p in enumerate(parts)])


def _explode_keys(df: DataFrame, record_id: str, keys: list[Column]) -> DataFrame:
    return df.select(record_id, F.explode(F.array(*keys)).alias("key")).where(F.col("key").isNotNull())


def partner_records(partners: DataFrame) -> DataFrame:
    """Distinct partner rows with a stable record id."""
    rows = partners.select(*PARTNER_ROW).distinct()
    rid = F.sha2(F.to_json(F.struct(*[F.col(c) for c in PARTNER_ROW])), 256)
    return rows.withColumn("record_id", rid)


def partner_keys(records: DataFrame) -> DataFrame:
    name = fold_text(F.col("NOME_SOCIO"))
    kind = F.col("COD_IDENTIFICADOR_SOCIO")
    masked = F.regexp_extract("CNPJ_CPF_SOCIO", r"^\*{3}([0-9]{6})\*{2}$", 1)
    digits = F.when((masked != "") & ~masked.isin(*UNINFORMATIVE_ID_DIGITS), masked)
    firm_id = F.when(F.length("CNPJ_CPF_SOCIO") == 14, F.substring("CNPJ_CPF_SOCIO", 1, 8))
    person = kind == "2"
    firm = kind == "1"
    foreign = kind == "3"
    keys = [
        F.when(person, _key(F.lit("P"), digits, name)),
        F.when(person, _key(F.lit("P"), digits, sorted_tokens(name))),
        F.when(person & (F.length(consonant_skeleton(name)) >= 4), _key(F.lit("P"), digits, consonant_skeleton(name))),
        F.when(firm, _key(F.lit("C"), firm_id)),
        F.when(firm & firm_id.isNull(), _key(F.lit("CN"), name)),
        F.when(foreign, _key(F.lit("F"), F.coalesce(F.col("PAIS"), F.lit("")), name)),
    ]
    return _explode_keys(records, "record_id", keys)


def partner_entity_resolution(partners: DataFrame) -> DataFrame:
    """Each distinct partner row with the entity it belongs to, the entity's size in rows and
    the number of companies the entity is a partner of."""
    records = partner_records(partners)
    clusters = cluster_by_keys(records, "record_id", partner_keys(records))
    labelled = records.join(clusters, "record_id")
    stats = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("entity_rows"), F.count_distinct("CNPJ_BASICO").alias("entity_companies"))
    return labelled.join(stats, "cluster_id").select(
        *PARTNER_ROW, F.col("cluster_id").alias("entity_id"), "entity_rows", "entity_companies")


def _street_type(c: Column) -> Column:
    folded = F.regexp_replace(fold_text(c), r"[.]", "")
    expr = None
    for spelling, canonical in STREET_TYPES:
        expr = (F.when(folded == spelling, canonical) if expr is None
                else expr.when(folded == spelling, canonical))
    return expr.otherwise(folded)


def address_key(df: DataFrame) -> Column:
    """Postcode digits (zero-padded), street type, street name, number and municipality."""
    cep_digits = F.regexp_replace(F.col("CEP"), "[^0-9]", "")
    cep = F.when((F.length(cep_digits) >= 7) & (F.length(cep_digits) <= 8), F.lpad(cep_digits, 8, "0"))
    number = fold_text(F.col("NUMERO"))
    number = F.when(F.regexp_replace(number, "[^A-Z0-9]", "").isin("SN", "S", "SNO"), F.lit("SN")).otherwise(
        F.regexp_replace(F.regexp_replace(number, "[^A-Z0-9]", ""), "^0+(?=.)", ""))
    return _key(cep, F.coalesce(_street_type(F.col("TIPO_DE_LOGRADOURO")), F.lit("")),
                fold_text(F.col("LOGRADOURO")), number, F.col("MUNICIPIO"))


def establishment_duplicate_detection(estab: DataFrame) -> DataFrame:
    """Establishment ids that are likely the same place as another id.

    Each id's current row gives an address key; ids sharing the address and also the trade
    name, the e-mail or the first phone are linked (sharing a phone or e-mail alone is common
    across a chain's branches, so the address is always required). Returns one row per id in a
    cluster of two or more ids, with the cluster's id (its smallest member) and size.
    """
    cols = ("NOME_FANTASIA", "CEP", "TIPO_DE_LOGRADOURO", "LOGRADOURO", "NUMERO", "MUNICIPIO",
            "CORREIO_ELETRONICO", "DDD_1", "TELEFONE_1")
    current = current_establishments(estab, *cols)
    rid = F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("~")) for c in ESTABLISHMENT_ID])
    # Parts are computed once each, so the three keys reuse them instead of repeating the rules.
    parts = current.select(
        rid.alias("record_id"), *ESTABLISHMENT_ID,
        address_key(current).alias("_address"),
        fold_text(F.col("NOME_FANTASIA")).alias("_name"),
        F.when(email_ok(F.col("CORREIO_ELETRONICO")), F.lower(strip_ws(F.col("CORREIO_ELETRONICO")))).alias("_email"),
        F.when(phone_ok(F.col("DDD_1"), F.col("TELEFONE_1")),
               F.concat(F.col("DDD_1"), F.col("TELEFONE_1"))).alias("_phone"),
    )
    records = parts
    keys = [_key(F.lit("AN"), F.col("_address"), F.col("_name")),
            _key(F.lit("AE"), F.col("_address"), F.col("_email")),
            _key(F.lit("AP"), F.col("_address"), F.col("_phone"))]
    clusters = cluster_by_keys(records, "record_id", _explode_keys(records, "record_id", keys))
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return (records.join(clusters, "record_id").join(sizes, "cluster_id")
            .select(*ESTABLISHMENT_ID, "cluster_id", "cluster_size"))
