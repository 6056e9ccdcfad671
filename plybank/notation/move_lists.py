"""Normalise moves from both platforms, and find duplicate move lists and frequent n-grams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    pmod,
    posexplode,
    regexp_count,
    size,
    split,
    xxhash64,
    zeroifnull,
)

from plybank.functions import moves
from plybank.functions.keys import game_id
from plybank.operators.games import (
    deduplicate_games_with_bare_moves,
    load_staged_games,
    count_distinct_platforms,
)
from plybank.operators.matching import join_summary
from plybank.sources.scratch import materialize

# Hash buckets per potentially frequent n-gram. This keeps each bucket's share of the infrequent
# n-grams low enough that hash collisions rarely cause false positives.
_BUCKETS_PER_FREQUENT_NGRAM = 16


def compute_move_stats(staged_games: DataFrame) -> DataFrame:
    """Return each game's normalised moves with its ply, capture and check counts."""
    bare_moves = col("bare_moves")
    return deduplicate_games_with_bare_moves(staged_games).select(
        game_id().alias("game_id"),
        bare_moves,
        moves.ply_count(bare_moves).alias("ply_count"),
        zeroifnull(regexp_count(bare_moves, lit("x[^ ]*"))).alias("captures"),
        zeroifnull(regexp_count(bare_moves, lit("[+#](?![^ ])"))).alias("checks"),
    )


def find_duplicate_move_lists(
    staged_games: DataFrame, min_plies: int = 20
) -> DataFrame:
    """Find move lists of at least `min_plies` plies shared by two or more distinct games.

    Nearly every move list is unique. Counting hashes first filters those out without reshuffling
    their text; the few remaining candidates are then grouped by the full text.
    """
    bare_moves = col("bare_moves")
    games = deduplicate_games_with_bare_moves(staged_games).filter(
        moves.ply_count(bare_moves) >= min_plies
    )
    columns = [
        "platform",
        "game_end_time",
        "white_username",
        "black_username",
        bare_moves,
    ]
    hashed_games = materialize(
        games.select(*columns, xxhash64(bare_moves).alias("fingerprint"))
    )
    duplicate_hashes = (
        hashed_games.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidates = join_summary(
        hashed_games, duplicate_hashes, ["fingerprint"], "left_semi"
    ).select(
        "*",
        posexplode(array("white_username", "black_username")).alias("side", "username"),
    )
    move_list_stats = candidates.groupBy(bare_moves).agg(
        moves.ply_count(bare_moves).alias("ply_count"),
        count_if(col("side") == 0).alias("games"),
        count_distinct("username").alias("players"),
        count_distinct_platforms().alias("platforms"),
        F.min("game_end_time").alias("first_played"),
        F.max("game_end_time").alias("last_played"),
    )
    return move_list_stats.filter(col("games") > 1)


def find_frequent_ngrams(
    staged_games: DataFrame,
    ngram_size: int = 4,
    inverse_support: int = 10_000,
    min_count: int = 5,
) -> DataFrame:
    """Return exact counts of the ply n-grams that make up at least 1/`inverse_support` of the total.

    Most n-grams are rare, and grouping by them would shuffle about one row per ply in the dataset.
    The first pass therefore aggregates into a fixed number of hash buckets. A frequent n-gram
    always hashes to a frequent bucket, so the second pass counts only the n-grams in those buckets.
    """
    move_lists = materialize(
        deduplicate_games_with_bare_moves(staged_games).select("bare_moves")
    )
    games = move_lists.select(split("bare_moves", " ").alias("plies"))
    exploded_plies = games.select("plies", posexplode("plies").alias("start", "ply"))
    ngram = [get("plies", col("start") + offset) for offset in range(ngram_size)]
    ngrams = exploded_plies.filter(
        col("start") + ngram_size <= size("plies")
    ).withColumn(
        "bucket",
        pmod(xxhash64(*ngram), lit(inverse_support * _BUCKETS_PER_FREQUENT_NGRAM)),
    )

    buckets = materialize(ngrams.groupBy("bucket").count())
    threshold = max(
        (buckets.agg(F.sum("count")).first()[0] or 0) / inverse_support, min_count
    )
    # At most `inverse_support` buckets can reach the threshold, which bounds the broadcast size.
    frequent_buckets = broadcast(
        buckets.filter(col("count") >= threshold).select("bucket")
    )
    return (
        ngrams.join(frequent_buckets, "bucket", "left_semi")
        .groupBy(concat_ws(" ", *ngram).alias("move_run"))
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") >= threshold)
    )


def normalise_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's moves with move numbers, comments and the result removed."""
    return compute_move_stats(load_staged_games(spark, data_dir))


def repeated_move_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return move lists shared by distinct games, such as prearranged draws."""
    return find_duplicate_move_lists(load_staged_games(spark, data_dir))


def frequent_move_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent four-ply sequences, at any point in a game."""
    return find_frequent_ngrams(load_staged_games(spark, data_dir))
