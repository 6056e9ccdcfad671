"""Delete games with no tracked player from the star schema, and the dimension rows this orphans."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plybank.functions.keys import normalise_username
from plybank.functions.results import COLOURS
from plybank.operators.accounts import get_tracked_accounts
from plybank.operators.star import count_key_references
from plybank.session import run_concurrently
from plybank.sources import journal
from plybank.sources.inputs import read_input
from plybank.sources.schemas import DIMENSION_LABELS
from plybank.sources.scratch import materialized
from plybank.sources.table import Table
from plybank.sources.warehouse import Warehouse

_PAIRING_KEY = ["platform_id", "white_id", "black_id"]


def prune_star(star: Mapping[str, Table], tracked_players: DataFrame) -> None:
    """Delete games where neither player is tracked, and dimension rows that only they reference.

    Games with a missing player or platform label cannot be checked and are retained. All five
    tables are updated through one journal, and only affected fact partitions are rewritten.
    """
    fact = star["games"]
    dimensions = [star[name] for name in DIMENSION_LABELS]
    journal.recover(fact, *dimensions)
    games = fact.read()
    with materialized(
        _find_untracked_pairings(star, tracked_players)
    ) as untracked_pairings:
        games_to_delete = games.join(untracked_pairings, _PAIRING_KEY, "left_semi")
        if not (partitions := fact.partitions_of(games_to_delete)):
            return

        def drop_untracked(df: DataFrame) -> DataFrame:
            return df.join(untracked_pairings, _PAIRING_KEY, "left_anti")

        def prune_fact(txn: journal.Journal) -> None:
            hint_args = ("rebalance", *fact.partition_by)
            txn.replace_partitions(
                fact, partitions, lambda df: drop_untracked(df).hint(*hint_args)
            )

        def prune_dimension(txn: journal.Journal, name: str) -> None:
            key, table = f"{name}_id", star[name]
            orphaned_keys = count_key_references(games_to_delete, name).join(
                count_key_references(drop_untracked(games), name), key, "left_anti"
            )
            txn.replace(table, table.read().join(orphaned_keys, key, "left_anti"))

        with journal.changing(fact, *dimensions) as txn:
            dimension_jobs = (
                partial(prune_dimension, txn, name) for name in DIMENSION_LABELS
            )
            run_concurrently(fact.spark, partial(prune_fact, txn), *dimension_jobs)


def _find_untracked_pairings(
    star: Mapping[str, Table], tracked_players: DataFrame
) -> DataFrame:
    players, platforms = (
        star[name]
        .read()
        .select(f"{name}_id", DIMENSION_LABELS[name])
        .dropna()
        .distinct()
        for name in ("player", "platform")
    )
    accounts = players.withColumn("account", normalise_username("username"))
    tracked_accounts = (
        get_tracked_accounts(tracked_players)
        .join(platforms, "platform")
        .join(accounts, "account")
    )
    pairings = star["games"].read().select(_PAIRING_KEY).distinct()
    pairings = pairings.join(platforms, "platform_id", "left_semi")
    for key in (f"{colour}_id" for colour in COLOURS):
        pairings = pairings.join(
            players.withColumnRenamed("player_id", key), key, "left_semi"
        )
        tracked_side = tracked_accounts.withColumnRenamed("player_id", key)
        pairings = pairings.join(tracked_side, ["platform_id", key], "left_anti")
    return pairings


def prune_unlisted_games(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> None:
    """Delete stored games with no player in the `tracked_players` input under `data_dir`."""
    warehouse.require_star_for_writing()
    prune_star(warehouse.traced_star, read_input(spark, data_dir, "tracked_players"))
