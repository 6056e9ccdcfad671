"""Player profile snapshots: current table, SCD Type 2 history and point-in-time title lookup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, to_date

from plybank.functions.keys import normalise_username, safe_folder_name
from plybank.functions.results import COLOURS, count_wins
from plybank.operators.accounts import ACCOUNT_KEY
from plybank.operators.arrivals import load_conditions
from plybank.operators.games import load_games
from plybank.operators.ranking import first_per_key
from plybank.operators.sequences import join_as_of, with_position, with_previous
from plybank.sources import journal
from plybank.sources.inputs import read_input
from plybank.sources.schemas import LONG, TEXT, TIMESTAMP_NTZ, struct
from plybank.sources.scratch import materialize, materialized
from plybank.sources.table import Table
from plybank.sources.upkeep import upsert
from plybank.sources.warehouse import Warehouse

VERSIONED_FIELDS = ("title", "country", "account_status")

_CURRENT_PROFILE_SCHEMA = struct(
    platform=TEXT,
    account=TEXT,
    snapshot_id=LONG,
    observed_at=TIMESTAMP_NTZ,
    first_observed_at=TIMESTAMP_NTZ,
    title=TEXT,
    country=TEXT,
    account_status=TEXT,
    bio=TEXT,
    site=TEXT,
)


def current_profiles(warehouse: Warehouse) -> Table:
    """Return the table of each account's latest snapshot, partitioned by `site`."""
    return warehouse.table(
        "marts/current_profiles",
        _CURRENT_PROFILE_SCHEMA,
        key=tuple(ACCOUNT_KEY),
        partition_by=("site",),
    )


def merge_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert snapshots into the current profiles. An older snapshot never replaces a newer one."""
    updates = snapshots.withColumns(
        {
            "account": normalise_username("username"),
            "first_observed_at": col("observed_at"),
        }
    )
    table = current_profiles(warehouse)
    journal.recover(table)
    with materialized(_get_latest_per_account(updates)) as latest_profiles:
        upsert(table, latest_profiles, _get_latest_per_account)


def _get_latest_per_account(rows: DataFrame) -> DataFrame:
    snapshot = F.struct("observed_at", "snapshot_id", *VERSIONED_FIELDS, "bio")
    accounts = rows.groupBy(ACCOUNT_KEY).agg(
        F.max(snapshot).alias("latest"),
        F.min("first_observed_at").alias("first_observed_at"),
    )
    site = safe_folder_name(col("platform")).alias("site")
    return accounts.select(*ACCOUNT_KEY, "latest.*", "first_observed_at", site)


def find_versions(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the snapshots where `fields` changed, with `valid_from` and `version_number`.

    Snapshots are deduplicated by account and timestamp, keeping the highest `snapshot_id`.
    """
    normalised = snapshots.withColumns(
        {"account": normalise_username("username"), "valid_from": col("observed_at")}
    )
    deduplicated = first_per_key(
        normalised, [*ACCOUNT_KEY, "valid_from"], [desc("snapshot_id")]
    )
    day = to_date("valid_from")
    lagged = with_previous(deduplicated, ACCOUNT_KEY, ["valid_from"], day, fields)
    changes = lagged.filter(~F.struct(*fields).eqNullSafe(col("previous")))
    versions = materialize(changes.select(*ACCOUNT_KEY, "valid_from", *fields))
    return materialize(
        with_position(versions, ACCOUNT_KEY, ["valid_from"], day, "version_number")
    )


def build_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's title, country and status.

    Each version is valid until the next one starts.
    """
    versions = find_versions(snapshots, VERSIONED_FIELDS)
    end_times = versions.select(
        *ACCOUNT_KEY,
        (col("version_number") - 1).alias("version_number"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*ACCOUNT_KEY, "version_number"], "left").select(
        *ACCOUNT_KEY, "version_number", "valid_from", "valid_to", *VERSIONED_FIELDS
    )


def count_results_by_title(games: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count games and wins per platform and title pair, using titles as of each game's end.

    A title is `none` if the latest prior snapshot has no title, and `unknown` if there is no
    prior snapshot.
    """
    titles = find_versions(snapshots.fillna({"title": "none"}), ["title"])
    max_versions = titles.agg(F.max("version_number")).first()[0] or 0
    for colour in COLOURS:
        side = games.withColumn("account", normalise_username(f"{colour}_username"))
        with_title = join_as_of(
            side, titles, ACCOUNT_KEY, "game_end_time", "title", max_versions
        )
        games = with_title.withColumn(
            f"{colour}_title", coalesce("title", lit("unknown"))
        )
    return games.groupBy("platform", "white_title", "black_title").agg(
        count("*").alias("games"), count_wins("white"), count_wins("black")
    )


def player_profile_upsert(
    spark: SparkSession, data_dir: str, output_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert snapshots in `batches` batches by ID and return each account's current profile."""
    warehouse = Warehouse.at(spark, output_root)
    snapshots = read_input(spark, data_dir, "player_profiles")
    for batch_filter in load_conditions(snapshots, col("snapshot_id"), batches):
        merge_snapshots(snapshots.filter(batch_filter), warehouse)
    return current_profiles(warehouse).read().drop("site")


def player_profile_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the history of every account's title, country and status."""
    history = build_history(read_input(spark, data_dir, "player_profiles"))
    return Warehouse.at(spark, output_root).publish("profile_history", history)


def results_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game results grouped by the titles, if any, that the players held at the time."""
    snapshots = read_input(spark, data_dir, "player_profiles")
    return count_results_by_title(load_games(spark, data_dir), snapshots)
