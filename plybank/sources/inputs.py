"""Readers for a data directory's input tables, each a `<name>.parquet` file or directory.

If a raw input table is missing, reads fall back to the ingested raw layer in the same directory.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamReader

from plybank.session import overridden, get_shuffle_partitions
from plybank.sources import files, schemas

INPUT_SCHEMAS = {
    "landing_c": schemas.LANDING_C_SCHEMA,
    "landing_l": schemas.LANDING_L_SCHEMA,
    "raw_c": schemas.RAW_C_SCHEMA,
    "raw_l": schemas.RAW_L_SCHEMA,
    "staged_c": schemas.STAGED_C_SCHEMA,
    "staged_l": schemas.STAGED_L_SCHEMA,
    "tracked_players": schemas.TRACKED_PLAYERS_SCHEMA,
    "player_profiles": schemas.PLAYER_PROFILES_SCHEMA,
    "opening_book": schemas.OPENING_BOOK_SCHEMA,
    **{
        f"stored_{name}": schema for name, schema in schemas.STORED_STAR_SCHEMAS.items()
    },
}

LANDING_TABLES = {schemas.SITE_C: "landing_c", schemas.SITE_L: "landing_l"}
RAW_TABLES = {schemas.SITE_C: "raw_c", schemas.SITE_L: "raw_l"}
STAGING_TABLES = {schemas.SITE_C: "staged_c", schemas.SITE_L: "staged_l"}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def get_ingested_path(root: str, platform: str) -> str:
    """Return the path of a platform's ingested raw layer."""
    return f"{root}/raw/{schemas.require_platform(platform)}"


def read_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, in batch mode unless `reader` is streaming."""
    path = get_input_path(data_dir, table_name)
    schema = INPUT_SCHEMAS[table_name]
    platform = next(
        (site for site, raw_table in RAW_TABLES.items() if raw_table == table_name),
        None,
    )
    if platform and not files.exists(spark, path):
        ingested = read_ingested(spark, data_dir, platform, reader)
        return ingested.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
    return (reader or spark.read).schema(schema).parquet(path)


def read_ingested(
    spark: SparkSession,
    root: str,
    platform: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read the games in a platform's raw layer, including their lineage columns."""
    reader = (reader or spark.read).schema(schemas.INGESTED_SCHEMAS[platform])
    # Cap partition discovery: by default Spark starts one listing task per player directory.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with overridden(spark, {parallelism_key: get_shuffle_partitions(spark)}):
        df = reader.parquet(get_ingested_path(root, platform))
    if not df.isStreaming:
        # Coalesce because Spark packs at most a few dozen files into a task, even tiny ones.
        df = df.coalesce(get_shuffle_partitions(spark))
    return df.filter(isnotnull("game_index")) if platform == schemas.SITE_C else df


def read_stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read another warehouse's fact and dimension tables from `stored_*` inputs, keyed by name."""
    return {
        name: read_input(spark, data_dir, f"stored_{name}")
        for name in schemas.STORED_STAR_SCHEMAS
    }
