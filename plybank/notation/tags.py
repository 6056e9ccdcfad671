"""Extract site C's PGN tags in wide or long format, and validate them against the raw fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, lower, struct, when

from plybank.functions import pgn
from plybank.sources.inputs import read_input

_EXTRACTION_COVERAGE_SQL = """
    SELECT rules, time_class,
           count(*) AS raw_rows,
           count(opening) AS with_opening,
           count(termination) AS with_termination,
           count(moves) AS with_moves,
           count(DISTINCT opening) AS distinct_openings,
           coalesce(sum(length(moves)), 0) AS move_chars
    FROM (
        SELECT rules, time_class,
               pgn_opening(pgn) AS opening,
               pgn_termination(pgn) AS termination,
               pgn_moves(pgn) AS moves
        FROM {raw}
    )
    GROUP BY rules, time_class
"""


def extract_tags(df: DataFrame, text_column: str, tags: Mapping[str, str]) -> DataFrame:
    """Add one column per entry of `tags` (column name -> tag name) from a PGN column."""
    return df.withColumns(
        {name: pgn.tag(col(text_column), tag) for name, tag in tags.items()}
    )


def list_tag_pairs(raw_c: DataFrame) -> DataFrame:
    """Return distinct `(url, tag_name, tag_value)` rows; revisions can give a tag several values."""
    line = col("line")
    lines = raw_c.select(
        "url", explode(pgn.tag_lines(col("pgn"))).alias("line")
    ).distinct()
    return lines.select(
        "url",
        pgn.tag_name(line).alias("tag_name"),
        pgn.tag_value(line).alias("tag_value"),
    )


def find_tag_mismatches(raw_c: DataFrame) -> DataFrame:
    """Return distinct tags that differ from the record's corresponding field, ignoring case."""
    white_result = col("white_result")
    black_result = col("black_result")
    fields = {
        "White": col("white_username"),
        "Black": col("black_username"),
        "WhiteElo": col("white_rating").cast("string"),
        "BlackElo": col("black_rating").cast("string"),
        "Result": when(white_result == "win", "1-0")
        .when(black_result == "win", "0-1")
        .when(white_result.isNotNull() & black_result.isNotNull(), "1/2-1/2"),
    }
    tagged = raw_c.withColumns(
        {tag: pgn.tag_verbatim(col("pgn"), tag) for tag in fields}
    )
    comparisons = [
        struct(
            lit(tag).alias("tag_name"),
            col(tag).alias("tag_value"),
            field.alias("field_value"),
        )
        for tag, field in fields.items()
    ]
    unpivoted = tagged.select("url", inline(array(comparisons)))
    return unpivoted.filter(lower("tag_value") != lower("field_value")).distinct()


def pgn_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of site C's PGN tags in long format, so that any tag can be queried."""
    return list_tag_pairs(read_input(spark, data_dir, "raw_c"))


def pgn_field_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player, rating and result mismatches between site C's PGN tags and raw fields."""
    return find_tag_mismatches(read_input(spark, data_dir, "raw_c"))


def pgn_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the PGN SQL functions, and report how often each returns a non-null value."""
    pgn.register_sql_functions(spark)
    return spark.sql(_EXTRACTION_COVERAGE_SQL, raw=read_input(spark, data_dir, "raw_c"))
