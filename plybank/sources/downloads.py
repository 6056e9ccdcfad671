"""Load external files into a data directory: platform API responses and the tracked player list.

Fetching is out of scope for this library. An external fetcher saves each response as a file,
whose modification time is used as the fetch timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    unix_micros,
    url_decode,
    xxhash64,
)

from plybank.functions.times import from_epoch_micros
from plybank.operators.matching import join_summary
from plybank.sources import schemas
from plybank.sources.inputs import INPUT_SCHEMAS, LANDING_TABLES, get_input_path
from plybank.sources.scratch import materialize
from plybank.sources.table import Table


def land_downloads(
    spark: SparkSession, downloads: str, platform: str, data_dir: str
) -> None:
    """Append a platform's downloaded files to its landing table, skipping those already loaded."""
    table_name = LANDING_TABLES[schemas.require_platform(platform)]
    if platform == schemas.SITE_C:
        records = read_archive_files(spark, downloads)
        join_keys = ["url", "fetched_at"]
    else:
        records = read_feed_files(spark, downloads)
        join_keys = ["player", "fetched_at"]
    table = Table(
        spark, get_input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )
    table.append(
        join_summary(
            records, table.read().select(join_keys).distinct(), join_keys, "left_anti"
        )
    )


def load_player_list(spark: SparkSession, csv: str, data_dir: str) -> None:
    """Overwrite `tracked_players` from a CSV file with the header `username,platform,person_id`."""
    reader = spark.read.options(
        header=True, enforceSchema=False, comment="#", mode="FAILFAST"
    )
    players = materialize(reader.csv(csv, schemas.TRACKED_PLAYERS_SCHEMA))
    is_valid = isnotnull("username") & col("platform").isin(*schemas.PLATFORMS)
    if invalid_rows := players.filter(~is_valid.eqNullSafe(True)).take(10):
        raise ValueError(
            f"{csv} has entries without a username or a known platform: {invalid_rows}"
        )
    Table(spark, get_input_path(data_dir, "tracked_players"), players.schema).overwrite(
        players
    )


def read_feed_files(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read site L's `<download_dir>/**/<player>.ndjson` files as landing rows."""
    lines = _read_text(spark, download_dir, "*.ndjson", whole_files=False)
    return lines.select(
        xxhash64("path", "fetched_at", monotonically_increasing_id()).alias("line_id"),
        regexp_extract("path", r"([^/]*)\.ndjson\z", 1).alias("player"),
        "fetched_at",
        "body",
    )


def read_archive_files(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read site C's `<download_dir>/**/<player>/games/<YYYY>/<MM>.json` files as landing rows."""
    archives = _read_text(spark, download_dir, "*.json", whole_files=True)
    return archives.select(
        xxhash64("path", "fetched_at").alias("fetch_id"),
        regexp_replace("path", r"\.json\z", "").alias("url"),
        "fetched_at",
        "body",
    )


def _read_text(
    spark: SparkSession, directory: str, pattern: str, whole_files: bool
) -> DataFrame:
    text = spark.read.text(
        directory,
        wholetext=whole_files,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return text.select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path"),
        from_epoch_micros(mtime_micros).alias("fetched_at"),
        col("value").alias("body"),
    )
