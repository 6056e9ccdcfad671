"""Star schema queries that aggregate on the fact table's keys before joining dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    month,
    sha1,
    struct,
)

from plybank.functions.keys import game_natural_key
from plybank.functions.results import COLOURS, white_score
from plybank.operators.columns import union_all
from plybank.operators.matching import semi_join
from plybank.operators.ranking import top_n
from plybank.operators.star import count_key_references, join_dimensions
from plybank.plans.star import open_star
from plybank.sources.schemas import DIMENSION_LABELS
from plybank.sources.warehouse import Warehouse


def rank_openings_by_games(
    games: DataFrame, opening_dim: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top openings by game count. Games with no opening are ranked as one group."""
    game_counts = games.groupBy("opening_id").agg(F.count("*").alias("game_count"))
    enriched = game_counts.join(opening_dim, "opening_id", "left").select(
        "opening_id", "opening", "game_count"
    )
    return top_n(enriched, [desc("game_count"), asc_nulls_last("opening_id")], count)


def rank_players_by_white_wins(
    games: DataFrame, player_dim: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top players by wins as white, among those who have played both colours."""
    agg_exprs = []
    for colour in COLOURS:
        is_colour = col("colour") == colour
        agg_exprs += [
            count_if(is_colour & (col("winner") == colour)).alias(f"{colour}_wins"),
            count_if(is_colour).alias(f"{colour}_games"),
        ]
    player_stats = _explode_fact_sides(games).groupBy("player_id").agg(*agg_exprs)
    eligible_players = player_stats.filter(
        (col("white_games") > 0) & (col("black_games") > 0)
    )
    enriched = player_dim.join(eligible_players, "player_id").drop("player_id")
    return top_n(enriched, [desc("white_wins"), "username"], count)


def compare_sites(
    games: DataFrame, platform_dim: DataFrame, year: int, time_class: str
) -> DataFrame:
    """Compare platforms by month for one year and time class, reading one fact table partition."""
    partition_filter = (col("year") == year) & (
        col("time_class_id") == sha1(lit(time_class))
    )
    monthly_stats = (
        _explode_fact_sides(games.filter(partition_filter))
        .groupBy("platform_id", month("game_end_date").alias("month_number"))
        .agg(
            count_if(col("colour") == "white").alias("games"),
            count_distinct("player_id").alias("players"),
            avg("rating").alias("mean_rating"),
            avg(white_score()).alias("white_score"),
        )
    )
    return platform_dim.join(monthly_stats, "platform_id").drop("platform_id")


def _explode_fact_sides(games: DataFrame) -> DataFrame:
    """Explode each fact row into two, with `colour`, `player_id` and `rating`, in a single scan."""
    side_structs = [
        struct(
            lit(colour).alias("colour"),
            col(f"{colour}_id").alias("player_id"),
            col(f"{colour}_rating").alias("rating"),
        )
        for colour in COLOURS
    ]
    return games.select("*", inline(array(side_structs)))


def preview_star(spark: SparkSession, count: int = 10) -> DataFrame:
    """Return the first rows by key and the row count of each registered star schema table."""

    def preview_table(name: str, labelled_rows: DataFrame) -> DataFrame:
        row_count = spark.table(name).agg(F.count("*")).scalar()
        first_rows = top_n(labelled_rows.toDF("row_key", "label"), ["row_key"], count)
        return first_rows.select(
            lit(name).alias("table_name"), "*", row_count.alias("table_rows")
        )

    games = spark.table("games").orderBy("game_id").limit(count)
    referenced_players = semi_join(
        spark.table("player"), count_key_references(games, "player"), ["player_id"]
    )
    labelled_games = join_dimensions(games, {"player": referenced_players}).select(
        "game_id", game_natural_key()
    )
    dimension_previews = (
        preview_table(name, spark.table(name)) for name in DIMENSION_LABELS
    )
    return union_all([preview_table("games", labelled_games), *dimension_previews])


def popular_openings(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the most played openings in the star schema."""
    open_star(spark, data_dir, output_root)
    return rank_openings_by_games(spark.table("games"), spark.table("opening"), count)


def most_wins(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top players by wins as white, with win and game counts for each colour."""
    open_star(spark, data_dir, output_root)
    return rank_players_by_white_wins(
        spark.table("games"), spark.table("player"), count
    )


def time_class_comparison(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    year: int = 2020,
    time_class: str = "blitz",
) -> DataFrame:
    """Compare the two platforms by month for one year and time class in the star schema."""
    open_star(spark, data_dir, output_root)
    return compare_sites(
        spark.table("games"), spark.table("platform"), year, time_class
    )


def star_preview(
    spark: SparkSession, data_dir: str, output_root: str | None = None, count: int = 10
) -> DataFrame:
    """Return preview rows and row counts for the five star schema tables."""
    open_star(spark, data_dir, output_root)
    return preview_star(spark, count)


def query_star(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run SQL on the star schema's `games`, `player`, `opening`, `time_class` and `platform`."""
    warehouse.register_star()
    return warehouse.spark.sql(sql)
