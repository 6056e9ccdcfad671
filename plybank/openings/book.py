"""Match games to the opening book by opening name or by moves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    sequence,
    sha1,
)

from plybank.functions import moves
from plybank.functions.keys import game_id
from plybank.functions.names import normalise_opening_name
from plybank.operators.games import (
    STAGING_ORDER,
    load_staged_games,
    load_games,
    deduplicate_games,
)
from plybank.operators.ranking import first_per_key
from plybank.sources.inputs import read_input
from plybank.sources.warehouse import Warehouse


def match_names_to_book(games: DataFrame, book: DataFrame) -> DataFrame:
    """Left join the games' distinct openings to the book on the normalised opening name.

    Case, accents, punctuation and a trailing move are ignored; ties go to the lowest `book_id`.
    """
    join_key = normalise_opening_name(col("opening")).alias("plain_name")
    entries = book.select(
        join_key, "book_id", "eco", col("opening").alias("book_opening")
    )
    lookup = first_per_key(
        entries.filter(col("plain_name") != ""), ["plain_name"], ["book_id"]
    )
    counts = (
        games.dropna(subset="opening").groupBy("opening").agg(count("*").alias("games"))
    )
    openings = counts.select(
        sha1("opening").alias("opening_id"), "opening", "games", join_key
    )
    return openings.join(lookup, "plain_name", "left").drop("plain_name")


def match_moves_to_book(staged_games: DataFrame, book: DataFrame) -> DataFrame:
    """Match each game to a book line by longest prefix; ties go to the lowest `book_id`.

    Every move prefix up to the book's maximum depth is looked up in an equi-join. A single shuffle
    both deduplicates the games and selects the longest match, and carries no move text.
    """
    book_lines = (
        book.withColumn("line", moves.bare_moves(col("moves")))
        .withColumn("book_plies", moves.ply_count(col("line")))
        .filter(col("book_plies") > 0)
    )
    max_depth = book_lines.agg(F.max("book_plies")).first()[0] or 1
    lookup = first_per_key(book_lines, ["line"], ["book_id"]).select(
        "line", "book_id", "eco", col("opening").alias("book_opening"), "book_plies"
    )
    prefixes = (
        staged_games.withColumn("line", moves.opening_line(col("moves"), max_depth))
        .withColumn("ply", explode(sequence(lit(1), lit(max_depth))))
        .withColumn("line", moves.first_plies(col("line"), col("ply")))
    )
    matches = prefixes.join(lookup, "line", "left").filter(
        isnotnull("book_id") | (col("ply") == 1)
    )
    return deduplicate_games(
        matches, [*STAGING_ORDER, desc_nulls_last("book_plies")]
    ).select(
        game_id().alias("game_id"),
        col("opening").alias("site_opening"),
        "book_id",
        "eco",
        "book_opening",
        "book_plies",
    )


def opening_eco_codes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the opening dimension enriched with game counts and ECO codes."""
    book = read_input(spark, data_dir, "opening_book")
    enriched = match_names_to_book(load_games(spark, data_dir), book)
    return Warehouse.at(spark, output_root).publish("opening_codes", enriched)


def classify_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game using the opening book, even if the platform reported no opening."""
    book = read_input(spark, data_dir, "opening_book")
    return match_moves_to_book(load_staged_games(spark, data_dir), book)
