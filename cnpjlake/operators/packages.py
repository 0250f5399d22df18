"""Registry records from the contents of landed archives.

``package_lines`` unpacks each archive once, in a stream, and cuts its text into lines; Spark's own functions
then tell the fields of each line apart, once for all that is asked of it. An archive counts as readable when it is a complete ZIP with
exactly one file that matches its checksum. Unreadable archives have no lines and stop nothing.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.executor_code import ship_by_value
from cnpjlake.operators.pages import DIMENSION_CATALOG
from cnpjlake.sources.archives import TABLE_COLUMNS

ship_by_value(__name__)

# Fields of the publisher's establishment records that the registry table leaves out, by the column they follow.
_SKIPPED_AFTER = ("COD_MOTIVO_SITUACAO_CADASTRAL", "TELEFONE_2", "CORREIO_ELETRONICO")
RECORD_FIELDS = {
    "estabelecimentos": tuple(f for c in TABLE_COLUMNS["estabelecimentos"]
                              for f in ((c, None, None) if c in _SKIPPED_AFTER else (c,))),
    **{table: TABLE_COLUMNS[table] for table in ("empresas", "socios", "simples", "municipios")},
}
# Archive names (without number and ending) of the tables that the fact needs.
TABLE_ARCHIVES = {"estabelecimentos": r"RFB_ESTAB_[0-9]+", "empresas": r"RFB_EMPRESAS_[0-9]+", "socios": r"RFB_SOCIOS_[0-9]+",
                  "simples": "DIM_RFB_SIMPLES_NACIONAL", "municipios": "DIM_RFB_MUNICIPIOS"}
LOOKUPS = tuple(name for _, name in DIMENSION_CATALOG if name != TABLE_ARCHIVES["simples"])

_CHUNK = 1 << 20
_LINES = "path string, source_id bigint, modified_at timestamp, n_bytes bigint, is_readable boolean, lines array<string>"
_NUMBER = "_[0-9]+"


def _text_lines(file: io.BufferedIOBase) -> Iterator[list[str]]:
    """Lines of a Latin-1 text, a chunk's worth at a time; only a line feed, or one after a carriage return, ends a line."""
    rest = ""
    while chunk := file.read(_CHUNK):
        *lines, rest = (rest + chunk.decode("iso-8859-1")).split("\n")
        yield [line.removesuffix("\r") for line in lines]
    if rest:
        yield [rest.removesuffix("\r")]


def _only_file(content: bytes | None) -> tuple[zipfile.ZipFile, zipfile.ZipInfo] | None:
    """The archive and its one file, or None when it does not unpack whole."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        info, = archive.infolist()
        with archive.open(info) as file:
            while file.read(_CHUNK):
                pass
        return None if info.is_dir() else (archive, info)
    except Exception:  # damaged archives raise many kinds of errors, all with the same meaning here
        return None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, content in enumerate(batch["content"]):
            content = content.as_py()
            found = _only_file(content)
            known = [*batch.slice(i, 1).select(["path", "source_id", "modified_at"]).columns,
                     pa.array([None if content is None else len(content)], pa.int64()), pa.array([found is not None])]

            def row(lines: list[str | None]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([*known, pa.array([lines], pa.list_(pa.string()))], [c.split()[0] for c in _LINES.split(", ")])

            yield row([None])
            if found:
                with found[0].open(found[1]) as file:
                    yield from map(row, _text_lines(file))


def package_lines(packages: DataFrame) -> DataFrame:
    """Per archive one row without fields, then one row for each line of its text, with its ``fields`` and their number.

    ``series`` is the archive's name without the number that tells archives of one table apart, and
    ``n_demanded`` the number of fields that its records must have.
    """
    unpacked = packages.select("path", "source_id", "modified_at", "content").mapInArrow(_unpack, _LINES)
    lines = unpacked.select("path", "source_id", "modified_at", "n_bytes", "is_readable", F.regexp_replace(archive_name(), f"{_NUMBER}$", "").alias("series"),
                            demanded_fields().alias("n_demanded"), F.explode("lines").alias("line"))
    return lines.withColumn("fields", record_fields(F.col("line"))).drop("line").withColumn("n_fields", F.array_size("fields"))


def archive_name() -> F.Column:
    return F.regexp_extract("path", r"([^/]+)\.zip$", 1)


def record_fields(line: F.Column) -> F.Column:
    """The fields of a record: NULL where nothing stands, empty text for an empty pair of quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*)'), F.lit(1))
    return F.transform(raw, lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
                                             F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
                       .when(f != "", f))


def demanded_fields() -> F.Column:
    """The number of fields that a record of this archive must have; NULL for unknown names."""
    name, demanded = archive_name(), F.lit(None).cast("int")
    demanded = F.when(name.startswith("DIM_RFB_"), 2)
    for table in ("simples", "socios", "estabelecimentos", "empresas"):
        demanded = F.when(name.rlike(f"^{TABLE_ARCHIVES[table]}$"), len(RECORD_FIELDS[table])).otherwise(demanded)
    return demanded


def verify_packages(lines: DataFrame) -> DataFrame:
    """Per archive: its size, whether it unpacks whole, its records and those with a wrong number of fields."""
    return (lines.groupBy("path", "source_id", "n_bytes", "is_readable", "n_demanded")
            .agg(F.count("n_fields").alias("n"), F.count_if(F.col("n_fields") != F.col("n_demanded")).alias("wrong"))
            .select("path", "source_id", "n_bytes", "is_readable", F.when(F.col("is_readable"), F.col("n")).alias("n_records"),
                    F.when(F.col("is_readable") & F.col("n_demanded").isNotNull(), F.col("wrong")).alias("n_malformed")))


def package_records(lines: DataFrame) -> DataFrame:
    """The records of all archives with a known name: ``archive``, ``fields`` and whether their number is right."""
    return (lines.where(F.col("n_fields").isNotNull() & F.col("n_demanded").isNotNull())
            .select("path", "source_id", "modified_at", "series", archive_name().alias("archive"), "fields",
                    (F.col("n_fields") == F.col("n_demanded")).alias("is_whole")))


def table_records(records: DataFrame, table: str) -> DataFrame:
    """The whole records of one registry table, with their source; repeats stay."""
    columns = [F.col("fields")[i].alias(c) for i, c in enumerate(RECORD_FIELDS[table]) if c]
    name = TABLE_ARCHIVES[table]
    return records.where((F.col("series") == name.removesuffix(_NUMBER)) & F.col("is_whole") & F.col("archive").rlike(f"^{name}$")).select("source_id", *columns)


def lookup_rows(records: DataFrame) -> DataFrame:
    """Code and description of every whole lookup record, with its source and the time its archive landed."""
    return (records.where(F.col("is_whole") & F.col("archive").isin(*LOOKUPS))
            .select("source_id", F.col("archive").alias("lookup"), F.col("fields")[0].alias("code"),
                    F.col("fields")[1].alias("description"), "modified_at"))


def preferred_descriptions(rows: DataFrame, lookup: str) -> DataFrame:
    """One description a code: that of the archive that landed last, then the greatest."""
    return (rows.where((F.col("lookup") == lookup) & F.col("code").isNotNull()).groupBy("code")
            .agg(F.max(F.struct("modified_at", "description"))["description"].alias("description")))
