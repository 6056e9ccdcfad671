"""Account features that can be compared across the two platforms.

A *trait* is a discrete distribution, stored as a map from bins to proportions that sum to 1, such
as the proportion of an account's games in each hour of the day. Bins are hours, months or names,
so their cardinality does not scale with the number of games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    hour,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    month,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from plybank.functions.keys import normalise_username
from plybank.functions.names import normalise_opening_name
from plybank.operators.accounts import ACCOUNT_KEY
from plybank.operators.games import explode_sides

HABITS = ("openings", "hours", "months")
TRAITS = ("name", "initials", "trigrams", "strength", *HABITS)

# A rating covers its own bin and RATING_REACH bins on either side, so similar ratings overlap.
RATING_STEP = 50
RATING_REACH = 4


def build_account_profiles(games: DataFrame) -> DataFrame:
    """Return each account's game count, mean `rating`, `main_word` of its username, and traits.

    `strength` is added by `with_strength`, since it depends on how the rating scales differ.
    """
    words = split("account", r"\P{L}+")
    by_length = transform(words, lambda word: struct(length(word), word.alias("word")))
    padded_name = concat(lit(" "), "account", lit(" "))
    trigrams = regexp_extract_all(padded_name, lit("(?s)(?=(...))"))
    bins = {
        "name": array(F.hash("account")),
        "initials": array(F.hash(substring("main_word", 1, 2))),
        "trigrams": array_distinct(
            transform(trigrams, lambda trigram: F.hash(trigram))
        ),
    }
    return (
        _aggregate_habits(games)
        .withColumn("main_word", array_max(by_length)["word"])
        .withColumns(bins)
        .withColumns({trait: _uniform_distribution(col(trait)) for trait in bins})
    )


def with_strength(accounts: DataFrame, rating: Column) -> DataFrame:
    """Add the `strength` trait and its centre bin `rating_step` from a rating on a common scale."""
    centre_bin = col("rating_step")
    bins = sequence(centre_bin - RATING_REACH, centre_bin + RATING_REACH)
    binned = accounts.withColumn("rating_step", floor(rating / RATING_STEP).cast("int"))
    return binned.withColumn("strength", _uniform_distribution(coalesce(bins, array())))


def bhattacharyya_coefficient(left: Column, right: Column) -> Column:
    """Return the overlap of two distributions: 1 if identical, 0 if they share no bins."""
    terms = map_zip_with(left, right, lambda _, p, q: zeroifnull(sqrt(p * q)))
    return aggregate(map_values(terms), lit(0.0), lambda acc, x: acc + x)


def to_sparse_vector(trait_weights: dict[str, float]) -> list[Column]:
    """Build sparse `tokens` and `weights` whose dot product is the weighted sum of trait overlaps."""
    tokens = [
        f"transform(map_keys({trait}), s -> xxhash64('{trait}', s))"
        for trait in trait_weights
    ]
    weights = [
        f"transform(map_values({trait}), share -> sqrt(share * {weight}D))"
        for trait, weight in trait_weights.items()
    ]
    return [
        concat(*map(expr, tokens)).alias("tokens"),
        concat(*map(expr, weights)).alias("weights"),
    ]


def _aggregate_habits(games: DataFrame) -> DataFrame:
    opening_hash = xxhash64(normalise_opening_name(col("opening")))
    bins = array(
        when(isnotnull("opening"), opening_hash),
        hour("game_end_time"),
        year("game_end_time") * 12 + month("game_end_time"),
    )
    counts = (
        explode_sides(games.select("*", posexplode(bins).alias("habit", "slot")))
        .groupBy(
            "platform", normalise_username("username").alias("account"), "habit", "slot"
        )
        .agg(
            count("*").alias("games"),
            F.sum("rating").alias("rating_sum"),
            count("rating").alias("ratings"),
        )
    )
    histogram_aggs, share_exprs = [], []
    for index, habit in enumerate(HABITS):
        is_habit_bin = (col("habit") == index) & isnotnull("slot")
        entries = collect_list(when(is_habit_bin, struct("slot", "games")))
        histogram_aggs += [
            map_from_entries(entries).alias(habit),
            F.sum(when(is_habit_bin, col("games"))).alias(f"all_{habit}"),
        ]
        share_exprs.append(
            f"transform_values({habit}, (slot, n) -> n / all_{habit}) AS {habit}"
        )
    mean_rating = try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("rating")
    accounts = counts.groupBy(ACCOUNT_KEY).agg(mean_rating, *histogram_aggs)
    return accounts.selectExpr(
        *ACCOUNT_KEY, "all_hours AS games", "rating", *share_exprs
    )


def _uniform_distribution(bins: Column) -> Column:
    return map_from_arrays(bins, transform(bins, lambda _: 1 / size(bins)))
