"""Deciding what to download: landed dates, staleness per request, selection and the signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.dates import utc_date
from cnpjlake.functions.text import strip_ws
from cnpjlake.operators.pages import DIMENSIONS_GROUP, FILE_GROUPS

# The caller's continue signal, as JSON text without spaces.
SIGNAL_CONTINUE = '{"continue":"1"}'
SIGNAL_STOP = '{"continue":"0"}'
# Value of the manual-run flag that forces a refresh.
FORCE_VALUE = "1"
_LANDING_PATH = r"^landing/([^/]+)/RAW/([^/]+)/(.*)$"


def _groups() -> F.Column:
    return F.explode(F.array(*[F.lit(g) for g in FILE_GROUPS]))


def landing_parts(files: DataFrame) -> DataFrame:
    """Adds ``folder`` to listing rows whose path is ``landing/<source_id>/RAW/<folder>/...``
    with the row's own source id; other rows are dropped."""
    return (
        files.where(F.regexp_extract("path", _LANDING_PATH, 1) == F.col("source_id").cast("string"))
        .withColumn("folder", F.regexp_extract("path", _LANDING_PATH, 2))
    )


def landed_dates(files: DataFrame) -> DataFrame:
    """Four rows per source of the listing: each group's UTC day of its newest file and its
    number of distinct paths (NULL and 0 when the group has no file)."""
    per_group = (
        landing_parts(files)
        .where(F.col("folder").isin(*FILE_GROUPS))
        .groupBy("source_id", F.col("folder").alias("file_group"))
        .agg(F.max("modified_at").alias("newest"), F.countDistinct("path").alias("n_files"))
    )
    skeleton = files.select("source_id").distinct().select("source_id", _groups().alias("file_group"))
    return skeleton.join(per_group, ["source_id", "file_group"], "left").select(
        "source_id", "file_group",
        utc_date(F.col("newest")).alias("landed_date"),
        F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
    )


def landed_file_inventory(files: DataFrame) -> DataFrame:
    """Per source and landing folder: distinct files, bytes, empty and unfinished files, newest change."""
    per_path = (
        landing_parts(files)
        .groupBy("source_id", "folder", "path")
        .agg(F.max("length").alias("size"), F.max("modified_at").alias("modified_at"))
    )
    return per_path.groupBy("source_id", "folder").agg(
        F.count("*").alias("n_files"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size") == 0, True)).alias("n_empty"),
        F.count(F.when(F.col("path").endswith(".part"), True)).alias("n_partial"),
        F.max("modified_at").alias("newest"),
    )


def newest_pages(pages: DataFrame) -> DataFrame:
    """Each source's newest successful fetch with html (ties: greatest ``fetch_id``)."""
    return (pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())
            .groupBy("source_id").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id")))


def reconcile_landing(manifest: DataFrame, release_dates: DataFrame, files: DataFrame) -> DataFrame:
    """One row per path that a source's page offers or that landed, with its state.

    Takes one page per source; landed files of sources without one are left out. The first state
    that holds counts: unfinished, leftover (no longer offered), unresolved (no address), missing,
    empty, outdated (landed before the release), current.
    """
    landed = (landing_parts(files).where(F.col("folder").isin(*FILE_GROUPS))
              .groupBy("source_id", "path", F.col("folder").alias("landed_group"))
              .agg(F.max("length").alias("size"), F.max("modified_at").alias("landed_at")))
    offered = manifest.select("source_id", F.col("target_path").alias("path"), "file_group", "url", F.lit(True).alias("is_offered"))
    state = (F.when(F.col("path").endswith(".part"), "unfinished")
             .when(F.col("is_offered").isNull(), "leftover")
             .when(F.col("landed_at").isNull() & F.col("url").isNull(), "unresolved")
             .when(F.col("landed_at").isNull(), "missing")
             .when(F.col("size") == 0, "empty")
             .when(F.col("release_date") > utc_date(F.col("landed_at")), "outdated")
             .otherwise("current"))
    return (offered.join(landed, ["source_id", "path"], "full")
            .join(release_dates.select("source_id", "release_date"), "source_id")
            .select("source_id", F.coalesce("file_group", "landed_group").alias("file_group"), "path", "url", state.alias("state")))


_MICROS_PER_HOUR = 3_600_000_000


def _hour(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))


def run_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each request's page: the source's successful fetch with html and the greatest
    ``fetched_at`` not after ``requested_at`` (ties: greatest ``fetch_id``); NULL when none.

    An as-of join in two parts, so no task holds a busy source's whole history and no
    request is paired with every fetch of its source:

    * fetches in the request's own hour: an equi-join on (source, hour), then the latest one
      not after the request;
    * fetches in earlier hours: the latest fetch of each (source, hour) is carried forward over
      the source's hours, a window over one row per (source, hour) only.
    """
    fetches = (pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())
               .select("source_id", "fetch_id", "fetched_at", _hour(F.col("fetched_at")).alias("hour")))
    runs = requests.select("run_id", "source_id", "requested_at", _hour(F.col("requested_at")).alias("hour"))
    best = F.struct("fetched_at", "fetch_id")

    same_hour = (runs.join(fetches, ["source_id", "hour"])
                 .where(F.col("fetched_at") <= F.col("requested_at"))
                 .groupBy("run_id").agg(F.max(best).alias("same_hour")))

    per_hour = fetches.groupBy("source_id", "hour").agg(F.max(best).alias("last"), F.lit(1).alias("kind"))
    asked = runs.select("source_id", "hour").distinct().select(
        "source_id", "hour", F.lit(None).cast(per_hour.schema["last"].dataType).alias("last"), F.lit(0).alias("kind"))
    w = (Window.partitionBy("source_id").orderBy("hour", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (asked.unionByName(per_hour)
               .withColumn("earlier", F.last("last", ignorenulls=True).over(w))
               .where(F.col("kind") == 0).select("source_id", "hour", "earlier"))

    return (runs.join(same_hour, "run_id", "left").join(earlier, ["source_id", "hour"], "left")
            .select("run_id", "source_id",
                    F.greatest(F.col("same_hour"), F.col("earlier"))["fetch_id"].alias("fetch_id")))


def parse_run_requests(requests: DataFrame) -> DataFrame:
    """Selector tokens (upper-cased, split on ',', stripped, empties kept), force flag, picks-all."""
    tokens = F.transform(F.split(F.upper(F.col("arquivo")), ","), strip_ws)
    return requests.select(
        "run_id", "source_id",
        tokens.alias("tokens"),
        F.coalesce(F.col("exec_manual") == FORCE_VALUE, F.lit(False)).alias("forced"),
        F.coalesce(F.exists(tokens, lambda t: (t == "*") | (t == "")), F.lit(False)).alias("picks_all"),
    )


def detect_stale(requests: DataFrame, run_page: DataFrame, release_dates: DataFrame,
                 landed: DataFrame) -> DataFrame:
    """Four rows per request: release and landed dates, force flag and staleness.

    ``is_stale = forced OR landed_date IS NULL OR release_date > landed_date`` with a NULL
    release date making the comparison false. Dates compare as dates.
    """
    releases = release_dates.select("fetch_id", "release_date")
    base = (
        requests.select("run_id", "source_id",
                        F.coalesce(F.col("exec_manual") == FORCE_VALUE, F.lit(False)).alias("forced"))
        .join(run_page.select("run_id", "fetch_id"), "run_id", "left")
        .join(releases, "fetch_id", "left")
        .select("run_id", "source_id", "forced", "release_date", _groups().alias("file_group"))
    )
    return (
        base.join(landed.select("source_id", "file_group", "landed_date"), ["source_id", "file_group"], "left")
        .select(
            "run_id", "source_id", "file_group", "release_date", "landed_date", "forced",
            (F.col("forced") | F.col("landed_date").isNull()
             | F.coalesce(F.col("release_date") > F.col("landed_date"), F.lit(False))).alias("is_stale"),
        )
    )


def selector_picks(tokens: F.Column, file_group: F.Column, name: F.Column) -> F.Column:
    """A lookup file is picked by a token contained in its name; a shard by a token contained
    in its upper-cased group; '*' picks everything. NULL tokens pick nothing."""
    target = F.when(file_group == DIMENSIONS_GROUP, name).otherwise(F.upper(file_group))
    return F.coalesce(F.exists(tokens, lambda t: (t == "*") | target.contains(t)), F.lit(False))


def plan_downloads(requests: DataFrame, run_page: DataFrame, manifest: DataFrame,
                   staleness: DataFrame) -> DataFrame:
    """Per request, the manifest rows of its page whose group is stale and that its selector
    picks; each target once. Forcing never bypasses the selector."""
    parsed = parse_run_requests(requests).select("run_id", "tokens")
    stale = staleness.where("is_stale").select("run_id", "file_group")
    return (
        run_page.where(F.col("fetch_id").isNotNull()).select("run_id", "fetch_id")
        .join(manifest.drop("source_id"), "fetch_id")
        .join(stale, ["run_id", "file_group"], "left_semi")
        .join(parsed, "run_id")
        .where(selector_picks(F.col("tokens"), F.col("file_group"), F.col("name")))
        .join(run_page.select("run_id", "source_id"), "run_id")
        .select("run_id", "source_id", "file_group", "name", "url", "target_path")
    )


def refresh_signal(staleness: DataFrame) -> DataFrame:
    """One row per request: ``{"continue":"1"}`` when any group is stale, else ``{"continue":"0"}``."""
    return staleness.groupBy("run_id", "source_id").agg(
        F.when(F.bool_or("is_stale"), F.lit(SIGNAL_CONTINUE)).otherwise(F.lit(SIGNAL_STOP)).alias("signal")
    )


def refresh_decisions(staleness: DataFrame, landed: DataFrame, plan: DataFrame) -> DataFrame:
    """Four rows per request: what has landed of each group, whether it is stale, how many files are
    to be downloaded, and the signal of the whole request."""
    planned = plan.groupBy("run_id", "file_group").agg(F.count("*").alias("n_planned"))
    return (
        staleness.join(landed.select("source_id", "file_group", "n_files"), ["source_id", "file_group"], "left")
        .join(planned, ["run_id", "file_group"], "left")
        .join(refresh_signal(staleness).select("run_id", "signal"), "run_id")
        .select("run_id", "source_id", "file_group", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                "release_date", "landed_date", "is_stale", F.coalesce("n_planned", F.lit(0)).cast("bigint").alias("n_planned"), "signal")
    )


def page_fetch_health(pages: DataFrame, release_dates: DataFrame) -> DataFrame:
    """Per source: fetches, successes, failures, missing bodies, successes without a release
    date, and the last successful fetch with a body."""
    ok_with_html = (F.col("status_code") == 200) & F.col("html").isNotNull()
    dates = release_dates.select("fetch_id", "release_date")
    return (
        pages.join(dates, "fetch_id", "left")
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count(F.when(F.col("status_code") == 200, True)).alias("n_ok"),
            F.count(F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), True)).alias("n_failed"),
            F.count(F.when(F.col("html").isNull(), True)).alias("n_no_html"),
            F.count(F.when(ok_with_html & F.col("release_date").isNull(), True)).alias("n_ok_without_date"),
            F.max(F.when(ok_with_html, F.col("fetched_at"))).alias("last_ok_at"),
        )
    )


def release_history(pages: DataFrame, release_dates: DataFrame) -> DataFrame:
    """Per source and announced release date: first and last fetch that showed it, and how many."""
    ok = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull()).select("fetch_id", "fetched_at")
    return (
        release_dates.where(F.col("release_date").isNotNull())
        .join(ok, "fetch_id")
        .groupBy("source_id", "release_date")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
             F.count("*").alias("n_fetches"))
    )


def landing_lag(staleness: DataFrame) -> DataFrame:
    """Per source and file group, over its requests: how many found the group stale, and how
    many days the landed files trailed the announced release (requests with both dates)."""
    lag = F.datediff(F.col("release_date"), F.col("landed_date"))
    return staleness.groupBy("source_id", "file_group").agg(
        F.count("*").alias("n_requests"),
        F.count(F.when(F.col("is_stale"), True)).alias("n_stale"),
        F.count(lag).alias("n_dated"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
    )
