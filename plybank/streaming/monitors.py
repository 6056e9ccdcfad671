"""Data quality monitors for site L: feed health and consistency of mirrored game records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from plybank.functions.results import COLOURS
from plybank.functions.times import epoch_micros, epoch_seconds, from_epoch_micros
from plybank.sources import landing
from plybank.sources.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, struct
from plybank.sources.scratch import materialized
from plybank.sources.warehouse import Warehouse
from plybank.streaming.live_table import LiveTable
from plybank.streaming.runner import Inbox, run_available_now, replay

LATE_AFTER_HOURS = 48
ALERT_THRESHOLD_PERCENT = 5
MIRROR_WINDOW_DAYS = 7

_MICROS_PER_HOUR = 3_600_000_000
_GAME_OUTCOME_SCHEMA = struct(winner=TEXT, status=TEXT, opening_name=TEXT)


def hourly_feed_health(warehouse: Warehouse) -> LiveTable:
    """Return the live table of received, bad and late counts per fetch hour, with an alert flag."""

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in counts_schema.names)
        )
        alert = col("bad_lines") * 100 > col("received") * ALERT_THRESHOLD_PERCENT
        return hourly_df.withColumn("alert", alert)

    counts_schema = struct(
        received=LONG, game_lines=LONG, bad_lines=LONG, late_games=LONG
    )
    schema = struct(struct(hour_start=TIMESTAMP_NTZ), counts_schema, alert=BOOLEAN)
    return LiveTable(
        warehouse.table("live/feed_health", schema), aggregate_by_hour, max_changes=0
    )


def watch_feed_health(inbox: Inbox, warehouse: Warehouse) -> None:
    """Aggregate new landing records by fetch hour, regardless of how late they arrive."""
    fetched_micros = epoch_micros(col("fetched_at"))
    is_game = isnull("reason")
    is_late = (
        col("lastmoveat") * 1000 < fetched_micros - LATE_AFTER_HOURS * _MICROS_PER_HOUR
    )
    metrics_df = landing.flatten_feed(inbox.stream("landing_l")).select(
        from_epoch_micros(
            fetched_micros - pmod(fetched_micros, lit(_MICROS_PER_HOUR))
        ).alias("hour_start"),
        lit(1).cast("long").alias("received"),
        is_game.cast("long").alias("game_lines"),
        (~is_game).cast("long").alias("bad_lines"),
        (is_game & is_late).eqNullSafe(True).cast("long").alias("late_games"),
        (~is_game).alias("alert"),
    )
    writer = metrics_df.writeStream.foreachBatch(hourly_feed_health(warehouse).merge)
    run_available_now(writer, warehouse, "feed_health")


def mirror_pairs(warehouse: Warehouse) -> LiveTable:
    """Return the live table of white/black record agreement per game and pair of fetch times."""

    def aggregate_agreement(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("id", "white_fetched_at", "black_fetched_at")
        return grouped.agg(bool_and("agrees").alias("agrees"))

    schema = struct(
        id=TEXT,
        white_fetched_at=TIMESTAMP_NTZ,
        black_fetched_at=TIMESTAMP_NTZ,
        agrees=BOOLEAN,
    )
    return LiveTable(warehouse.table("live/mirror_pairs", schema), aggregate_agreement)


def match_mirror_copies(inbox: Inbox, warehouse: Warehouse) -> None:
    """Match the records of a game fetched for white and for black at most a week apart.

    A stream-stream join would produce the Cartesian product of both sides' duplicates. Instead,
    each batch is pre-aggregated to the min and max outcome per game, colour and fetch time,
    then joined only to stored rows from the same or adjacent weeks.
    """
    history_table = warehouse.table(
        "live/ledgers/mirror_deliveries",
        struct(
            id=TEXT,
            colour=TEXT,
            fetched_at=TIMESTAMP_NTZ,
            least=_GAME_OUTCOME_SCHEMA,
            greatest=_GAME_OUTCOME_SCHEMA,
            week=LONG,
        ),
        partition_by=("week",),
    )
    week = floor(epoch_seconds(col("fetched_at")) / (MIRROR_WINDOW_DAYS * 86_400))

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = batch_df.groupBy(
            "id", "colour", "fetched_at", week.alias("week")
        ).agg(F.min("verdict").alias("least"), F.max("verdict").alias("greatest"))
        with materialized(summary_df) as incoming_df:
            first_week, last_week = incoming_df.agg(
                F.min("week"), F.max("week")
            ).first()
            if first_week is None:
                return
            # Replaying a batch appends duplicate rows, but they do not affect the resulting pairs.
            history_table.append(incoming_df)
            candidates_df = history_table.read().filter(
                col("week").between(first_week - 1, last_week + 1)
            )
            mirror_pairs(warehouse).merge(
                _join_mirrored_records(incoming_df, candidates_df), batch_id
            )

    player_colours = [
        when(col("player") == col(f"players_{colour}_user_id"), colour)
        for colour in COLOURS
    ]
    records_df = inbox.stream("raw_l").select(
        "id",
        "fetched_at",
        F.struct(*_GAME_OUTCOME_SCHEMA.names).alias("verdict"),
        explode(array_compact(array(player_colours))).alias("colour"),
    )
    run_available_now(
        records_df.writeStream.foreachBatch(match_batch), warehouse, "mirror_pairs"
    )


def _join_mirrored_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    exploded_df = incoming_df.withColumn(
        "week", explode(sequence(col("week") - 1, col("week") + 1))
    )
    joined_df = exploded_df.alias("new").join(
        existing_df.alias("known"), ["id", "week"]
    )
    return joined_df.filter(
        "new.colour <> known.colour"
        f" AND abs(new.fetched_at - known.fetched_at) <= INTERVAL {MIRROR_WINDOW_DAYS} DAYS"
    ).selectExpr(
        "id",
        "if(new.colour = 'white', new.fetched_at, known.fetched_at) AS white_fetched_at",
        "if(new.colour = 'black', new.fetched_at, known.fetched_at) AS black_fetched_at",
        "least(new.least, known.least) = greatest(new.greatest, known.greatest) AS agrees",
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay site L's landing records and return hourly feed health metrics."""
    warehouse = replay(spark, data_dir, watch_feed_health, ["landing_l"])
    return hourly_feed_health(warehouse).read()


def stream_mirror_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay site L's raw games and return the mirrored record pairs with an agreement flag."""
    warehouse = replay(spark, data_dir, match_mirror_copies, ["raw_l"])
    return mirror_pairs(warehouse).read()
