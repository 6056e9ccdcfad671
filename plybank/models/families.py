"""Predict opening families from moves alone, using site L's labelled games as training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, max_by, struct, when, year

from plybank.functions import moves
from plybank.functions.names import opening_family
from plybank.operators.columns import union_all
from plybank.operators.lines import iter_ply_bands, hash_move_prefixes
from plybank.operators.matching import force_skew_join_optimization
from plybank.operators.normalise import end_time
from plybank.operators.ranking import first_per_key
from plybank.sources.inputs import read_input
from plybank.sources.schemas import SITE_L
from plybank.sources.scratch import materialize


def predict_families(raw_l: DataFrame, train_before: int) -> DataFrame:
    """Train on labelled standard games before the year `train_before` and classify later games.

    The model is a decision tree over plies. A line (move prefix) is extended while its training
    games have conflicting labels. Each line predicts its most frequent family, and a game takes
    the prediction of its longest matching line. A prediction needs at least two supporting games,
    except at the root.
    """
    force_skew_join_optimization(raw_l.sparkSession)
    valid_games = raw_l.filter(
        "variant = 'standard' AND moves <> '' AND lastmoveat IS NOT NULL"
    )
    dedup_order = ["fetched_at", "lastmoveat", "moves", asc_nulls_last("opening_name")]
    games = materialize(
        first_per_key(valid_games, ["id"], dedup_order).select(
            "id",
            opening_family(col("opening_name")).alias("family"),
            moves.bare_moves(col("moves")).alias("bare_moves"),
            (year(end_time(SITE_L)) < train_before).alias("is_training"),
        )
    )
    candidates = []
    pending = games.filter("NOT is_training OR family IS NOT NULL")
    for first_ply, last_ply in iter_ply_bands(0):
        prefixes = hash_move_prefixes(pending, first_ply, last_ply)
        lines = materialize(_compute_line_votes(prefixes.filter("is_training")))
        votes = prefixes.filter("NOT is_training").join(
            lines.dropna(subset="vote"), ["line", "ply"]
        )
        candidates.append(votes.select("id", "ply", "vote"))
        ambiguous = lines.filter(col("disputed") & (col("ply") == last_ply))
        if ambiguous.isEmpty():
            break
        band_ends = hash_move_prefixes(pending, last_ply, last_ply)
        pending = materialize(
            band_ends.join(ambiguous, "line", "left_semi").select(games.columns)
        )

    deepest_votes = (
        union_all(candidates).groupBy("id").agg(max_by("vote", "ply").alias("vote"))
    )
    predictions = games.filter("NOT is_training").join(deepest_votes, "id", "left")
    return predictions.selectExpr("id", "family", "vote AS predicted_family")


def _compute_line_votes(training_prefixes: DataFrame) -> DataFrame:
    """Return the lines that have a predicted family (`vote`) or conflicting labels (`disputed`)."""
    family_counts = training_prefixes.groupBy("line", "ply", "family").count()
    has_min_support = (col("count") > 1) | (col("ply") == 0)
    most_frequent = F.min(when(has_min_support, struct(-col("count"), "family")))
    lines = family_counts.groupBy("line", "ply").agg(
        most_frequent["family"].alias("vote"), (count("*") > 1).alias("disputed")
    )
    return lines.filter("vote IS NOT NULL OR disputed")


def predict_opening_family(
    spark: SparkSession, data_dir: str, train_before: int = 2021
) -> DataFrame:
    """Return the predicted and site-labelled family of site L games from `train_before` onwards."""
    return predict_families(read_input(spark, data_dir, "raw_l"), train_before)
