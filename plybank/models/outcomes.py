"""Predict the probability of a white win, a black win or neither from historical games."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    lit,
    posexplode,
    tanh,
    when,
    year,
    zeroifnull,
)

from plybank.functions.keys import game_id
from plybank.functions.results import COLOURS
from plybank.operators.games import load_games
from plybank.sources.scratch import materialize

OUTCOMES = (*COLOURS, "other")
# White's rating lead is scaled as tanh(lead / LEAD_SCALE). This is nearly linear for typical values
# but bounded, so an outlier rating cannot push a probability to 1.
LEAD_SCALE = 1600
# Additive smoothing for the outcome counts, so no outcome gets zero probability.
PSEUDOCOUNT = 0.01

_FEATURE_COLUMNS = ("lead", "imbalance", "unrated", "platform", "time_class")


def predict_outcomes(games: DataFrame, train_before: int) -> DataFrame:
    """Predict `p_white`, `p_black` and `p_other` for games from the year `train_before` onwards.

    The model is a multinomial logistic regression on rating lead, site and time class, trained on
    the earlier games. These are pre-aggregated by feature combination, so the optimiser iterates
    over a few thousand weighted rows regardless of input size.
    """
    features = _with_features(games)
    is_training = year("game_end_time") < train_before
    class_counts = [
        count_if(col("outcome") == outcome) + PSEUDOCOUNT for outcome in OUTCOMES
    ]
    train_df = materialize(
        features.filter(is_training)
        .withColumns({name: F.round(name, 2) for name in ("lead", "imbalance")})
        .groupBy(*_FEATURE_COLUMNS)
        .agg(array(class_counts).alias("tallies"))
        .select(*_FEATURE_COLUMNS, posexplode("tallies").alias("label", "weight"))
    )
    test_df = features.filter(~is_training)
    if train_df.isEmpty():
        probs = array_repeat(lit(1 / len(OUTCOMES)), len(OUTCOMES))
    else:
        test_df = _model().fit(train_df).transform(test_df)
        probs = vector_to_array("probability")
    prob_columns = (
        probs[label].alias(f"p_{outcome}") for label, outcome in enumerate(OUTCOMES)
    )
    return test_df.select(game_id().alias("game_id"), "outcome", *prob_columns)


def _with_features(games: DataFrame) -> DataFrame:
    rating_diff = col("white_rating").cast("double") - col("black_rating")
    lead = tanh(zeroifnull(rating_diff) / LEAD_SCALE)
    return games.withColumns(
        {
            "outcome": when(col("winner").isin(*COLOURS), col("winner")).otherwise(
                "other"
            ),
            "lead": lead,
            "imbalance": F.abs(lead),
            "unrated": rating_diff.isNull(),
        }
    )


def _model() -> Pipeline:
    hasher = FeatureHasher(
        inputCols=["platform", "time_class"], outputCol="pool", numFeatures=64
    )
    assembler = VectorAssembler(
        inputCols=["lead", "imbalance", "unrated", "pool"], outputCol="features"
    )
    regression = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, tol=1e-4
    )
    return Pipeline(stages=[hasher, assembler, regression])


def predict_game_outcome(
    spark: SparkSession, data_dir: str, train_before: int = 2021
) -> DataFrame:
    """Return predicted and actual outcomes for games from the year `train_before` onwards."""
    return predict_outcomes(load_games(spark, data_dir), train_before)
