import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from plybank.operators import ranking
from plybank.operators.games import (
    deduplicate_games_keeping_null_keys,
    deduplicate_games,
)
from plybank.operators.matching import semi_join, anti_join
from plybank.operators.neighbours import find_nearest_in_blocks, find_nearest_sets
from plybank.operators.quality import KeyValidationError, require_valid_key
from plybank.session import overridden
from tests.support import make_staged_games_df, make_df, staged, values


def over_ordered_window(window_func):
    return window_func.over(Window.partitionBy("key").orderBy("at", "id"))


@pytest.fixture(scope="module")
def events(spark):
    """Return events with a skewed key, many tied timestamps and some null values."""
    rng = random.Random(2)
    rows = [
        (event_id, rng.choice("aaaabc"), rng.randrange(200), rng.choice([None, 1, 2]))
        for event_id in range(300)
    ]
    return make_df(
        spark, "id int, key string, at int, value int", [*rows, (300, "alone", 0, 1)]
    )


def test_ratings_are_truncated_and_invalid_values_become_null(spark):
    ratings = [1500.9, -1.5, math.nan, math.inf, 2.0**31, None]
    staged_df = make_staged_games_df(
        spark, [staged(white_rating=rating) for rating in ratings]
    )
    assert values(staged_df, "white_rating") == [-1, 1500, None, None, None, None]


def test_deduplication_keeps_first_staged_row_and_does_not_merge_null_keys(spark):
    end = "2020-01-01 10:00:00"
    rows = [
        staged(end=end, row_id=1),
        staged(end=end, row_id=9, platform="site_c"),
        staged(end=end, row_id=8, platform="site_c"),
        staged(None, end=end, row_id=2),
        staged(None, end=end, row_id=3),
        staged(None, end=end, row_id=3, platform="site_c"),
    ]
    staged_df = make_staged_games_df(spark, rows)
    assert values(deduplicate_games(staged_df), "row_id") == [8]
    assert values(deduplicate_games_keeping_null_keys(staged_df), "row_id") == [
        2,
        3,
        3,
        8,
    ]


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    right_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert values(semi_join(left_df, right_df, ["key"]), "key") == ["a", None]
    assert values(anti_join(left_df, right_df, ["key"]), "key") == ["b"]


def test_key_validation_returns_row_count_or_reports_invalid_rows(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("b", 2), ("b", 3), (None, 4)])
    assert require_valid_key(df, "n") == 4
    assert require_valid_key(df.limit(0), "key") == 0
    with pytest.raises(
        KeyValidationError, match="null in 1 rows and repeated in 1"
    ) as exc_info:
        require_valid_key(df, "key")
    assert sorted(row.n for row in exc_info.value.offenders) == [2, 3, 4]


@pytest.mark.parametrize("group_limit_up_to", [1000, 3])
def test_top_n_per_key_with_and_without_window_group_limit(
    spark, events, group_limit_up_to
):
    expected_df = events.withColumn("place", over_ordered_window(row_number())).filter(
        "place <= 7"
    )
    with overridden(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_up_to}
    ):
        assert values(
            ranking.top_n_per_key(events, ["key"], ["at", "id"], 7)
        ) == values(expected_df)


def test_with_rank_matches_rank_window_function(events):
    df = events.dropna()
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value"), desc("at")))
    result_df = ranking.with_rank(df, ["key"], ["value", "at"])
    assert values(result_df) == values(df.withColumn("place", rank))


def test_nearest_sets_within_one_block_are_exact(spark):
    rng = random.Random(3)
    sets = {
        f"item{n:02}": set(rng.sample(range(25), rng.randrange(9))) for n in range(40)
    }
    rows = [("pool", item, item, sorted(tokens)) for item, tokens in sets.items()]
    rows.append(("another pool", "stranger", "stranger", list(range(25))))

    expected = []
    for item, tokens in sets.items():
        candidates = [other for other in sets if other != item and tokens & sets[other]]
        jaccard = {
            other: len(tokens & sets[other]) / len(tokens | sets[other])
            for other in candidates
        }
        nearest = sorted(candidates, key=lambda other: (-jaccard[other], other))[:3]
        expected += [
            (item, rank, other, jaccard[other]) for rank, other in enumerate(nearest, 1)
        ]

    schema = "pool string, item string, side string, tokens array<bigint>"
    result_df = find_nearest_sets(make_df(spark, schema, rows), count=3)
    assert values(result_df, "item", "place", "neighbour", "similarity") == expected


def test_neighbours_do_not_depend_on_shuffle_partition_count(spark):
    rng = random.Random(4)
    rows = [
        ("pool", f"item{n}", f"item{n}", rng.sample(range(40), 6)) for n in range(150)
    ]
    sets_df = make_df(
        spark, "pool string, item string, side string, tokens array<bigint>", rows
    )

    def find_neighbours(num_partitions):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with overridden(spark, settings):
            return values(
                find_nearest_sets(sets_df, count=2, block_size=16, orderings=2)
            )

    assert find_neighbours(2) == find_neighbours(5)


def test_adjacent_items_are_compared_across_block_boundaries(spark):
    # Item n shares a token with items n - 1 and n + 1 only.
    rows = [
        ("pool", 1, f"{n:02}", f"{n:02}", [n, n + 1], [1.0, 1.0]) for n in range(30)
    ]
    columns = "item string, side string, tokens array<bigint>, weights array<double>"
    items_df = make_df(spark, f"pool string, ordering int, {columns}", rows)
    assert (
        find_nearest_in_blocks(items_df, ["item"], count=2, block_size=4).count()
        == 2 * 29
    )
