"""Every version of each establishment, with the time for which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.keys import ESTABLISHMENT_ID

_LOAD_COLUMNS = ("ARQUIVO_ORIGEM", "DATA_CARGA")


def establishment_history(establishments: DataFrame) -> DataFrame:
    """One row per establishment and unbroken run of loads with the same attributes.

    Differing rows of one load count as the greatest of them. Attributes that return after a change
    start a new version. Repeated rows collapse before the shuffle; a late load takes its place in time.
    """
    attributes = [c for c in establishments.columns if c not in (*ESTABLISHMENT_ID, *_LOAD_COLUMNS)]
    states = establishments.groupBy(*ESTABLISHMENT_ID, "DATA_CARGA").agg(F.max(F.struct(*attributes)).alias("state"))
    in_time = Window.partitionBy(*ESTABLISHMENT_ID).orderBy("DATA_CARGA")
    versions = states.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    until = F.lead("DATA_CARGA").over(in_time)
    return versions.select(*ESTABLISHMENT_ID, "state.*", F.col("DATA_CARGA").alias("valid_from"), until.alias("valid_to"),
                           F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"))
