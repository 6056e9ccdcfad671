"""Game key audits: null keys, duplicate keys and key collisions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    struct,
    to_date,
    when,
    xxhash64,
)

from plybank.functions.keys import game_id, game_natural_key, has_game_key
from plybank.functions.times import format_timestamp
from plybank.operators.columns import union_all
from plybank.operators.games import (
    load_staged_games,
    load_games,
    deduplicate_games,
    read_staging_tables,
)
from plybank.operators.quality import build_key_checks

COMPARED_COLUMNS = (
    "black_rating",
    "black_username",
    "moves",
    "opening",
    "platform",
    "termination",
    "time_class",
    "white_rating",
    "white_username",
    "winner",
)


def audit_keys_by_stage(staged_games: DataFrame) -> DataFrame:
    """Report the not-null and uniqueness key checks at three build stages, without raising.

    `merged` is all rows, `deduplicated` keeps one row per key (including null), and
    `quarantined` also excludes the null key. All three are derived from the same per-key counts.
    """
    key_counts = staged_games.groupBy(game_natural_key().alias("key")).count()
    key = col("key")
    rows_kept_per_key = {
        "merged": col("count"),
        "deduplicated": lit(1),
        "quarantined": key.isNotNull().cast("int"),
    }
    reports = [
        struct(lit(stage).alias("checked_set"), *build_key_checks(key, row_count))
        for stage, row_count in rows_kept_per_key.items()
    ]
    return key_counts.agg(array(reports).alias("reports")).select(inline("reports"))


def reconcile_staged_rows(staged_games: DataFrame) -> DataFrame:
    """Count retained, duplicate and null-key staged rows per site and load date."""
    group_columns = ["platform", to_date("loaded_at").alias("load_date")]
    staged = staged_games.select(
        *group_columns, when(has_game_key(), "keyed").otherwise("keyless").alias("kind")
    )
    deduplicated = deduplicate_games(staged_games).select(
        *group_columns, lit("kept").alias("kind")
    )
    keyed_rows, keyless_rows, kept_rows = (
        count_if(col("kind") == kind) for kind in ("keyed", "keyless", "kept")
    )
    return (
        staged.unionByName(deduplicated)
        .groupBy("platform", "load_date")
        .agg(
            (keyed_rows + keyless_rows).alias("staged_rows"),
            keyless_rows.alias("keyless_rows"),
            (keyed_rows - kept_rows).alias("duplicate_rows"),
            kept_rows.alias("kept_rows"),
        )
        .withColumn("duplicate_share", col("duplicate_rows") / col("staged_rows"))
    )


def find_key_conflicts(*staging_tables: DataFrame) -> DataFrame:
    """Find game keys with conflicting staged rows, listing the differing columns and likely cause.

    `cross_platform` and `name_split` (`ab`+`c` vs. `a`+`bc`) are key collisions between different
    games; `revised` is a correction by the site. Ratings are compared before truncation. Columns
    are reduced to 64-bit hashes to avoid shuffling the move text.
    """

    def hash_column(name: str) -> Column:
        value = nanvl(col(name).cast("double"), lit(None)) if "rating" in name else name
        return xxhash64(value).alias(name)

    hashed_columns = [game_id().alias("game_id"), *map(hash_column, COMPARED_COLUMNS)]
    hashed_rows = union_all(
        table.filter(has_game_key()).select(hashed_columns) for table in staging_tables
    )
    conflict_flags = hashed_rows.groupBy("game_id").agg(
        count("*").alias("copies"),
        *((F.min(name) != F.max(name)).alias(name) for name in COMPARED_COLUMNS),
    )
    differing_columns = concat_ws(
        ",", *(when(col(name), name) for name in COMPARED_COLUMNS)
    )
    conflict_type = (
        when(col("platform"), "cross_platform")
        .when(col("white_username"), "name_split")
        .otherwise("revised")
    )
    report = conflict_flags.select(
        "game_id",
        "copies",
        differing_columns.alias("differing"),
        conflict_type.alias("kind"),
    )
    return report.filter(col("differing") != "")


def map_legacy_keys(games: DataFrame) -> DataFrame:
    """Map each game to its legacy 12-hour-clock key and count the games sharing that key.

    At most two games can collide: same players, same day, exactly twelve hours apart.
    """
    keys = games.select(
        game_id().alias("game_id"),
        format_timestamp(col("game_end_time"), twelve_hour_clock=True).alias(
            "legacy_end_time"
        ),
        game_id(twelve_hour_clock=True).alias("legacy_game_id"),
    )
    return keys.withColumn(
        "sharing_games", count("*").over(Window.partitionBy("legacy_game_id"))
    )


def game_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the game key is non-null and unique at three build stages."""
    return audit_keys_by_stage(load_staged_games(spark, data_dir))


def duplicate_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts per site and load date."""
    return reconcile_staged_rows(load_staged_games(spark, data_dir))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game keys whose duplicate rows have conflicting values."""
    return find_key_conflicts(*read_staging_tables(spark, data_dir))


def legacy_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map current game keys to legacy keys built with a 12-hour clock."""
    return map_legacy_keys(load_games(spark, data_dir))
