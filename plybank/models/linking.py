"""Link accounts on the two sites that belong to the same person (record linkage).

People with known accounts on both sites are used to estimate the offset between the rating scales
and the weight of each trait. Each account is then matched to the most similar account on the other
site. Matches known to be correct or incorrect train a logistic regression that scores the rest.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    map_keys,
    pmod,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plybank.models.traits import (
    TRAITS,
    to_sparse_vector,
    build_account_profiles,
    bhattacharyya_coefficient,
    with_strength,
)
from plybank.operators.accounts import ACCOUNT_KEY, get_account_owners
from plybank.operators.games import load_games, count_distinct_platforms
from plybank.operators.matching import join_summary
from plybank.operators.neighbours import find_nearest_in_blocks
from plybank.sources.inputs import read_input
from plybank.sources.schemas import SITE_C, SITE_L
from plybank.sources.scratch import materialize

BLOCK_SIZE = 512
RARE_TRIGRAMS = 2
EVIDENCE_COLUMNS = tuple(f"shared_{trait}" for trait in TRAITS)
# Prevents a trait with zero variance in a small labelled sample from dominating the weights.
MIN_VARIANCE = 0.02

_PAIR_KEY = ["account_c", "account_l"]
_SUFFIXES = {SITE_C: "c", SITE_L: "l"}


def propose_links(
    games: DataFrame, tracked: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return mutual best matches where neither account already has a known cross-site link.

    `probability` is the probability that the match is correct, given that the person plays on both
    sites. With no known links to train on, only identical names are proposed, with probability 0.5.
    """
    profiles = materialize(build_account_profiles(games))
    owners = get_account_owners(tracked)
    known_pairs = materialize(_known_pairs(profiles, owners))
    n_known, mean_gap = known_pairs.agg(
        count("*"), zeroifnull(avg("rating_gap"))
    ).first()
    rating_offset = when(col("platform") == SITE_C, mean_gap).otherwise(0)
    accounts = with_strength(profiles, col("rating") + rating_offset)

    trait_weights = _compute_trait_weights(known_pairs, n_known, accounts)
    matches = _with_evidence(_mutual_best_matches(accounts, trait_weights), accounts)
    pairs = materialize(
        _with_labels(matches, owners.join(known_pairs, "person_id", "left_semi"))
    )
    is_new_link = isnull("label") & (col("probability") >= min_probability)
    return (
        _with_probability(pairs)
        .filter(is_new_link)
        .select(*_PAIR_KEY, "probability", *EVIDENCE_COLUMNS)
    )


def _known_pairs(accounts: DataFrame, owners: DataFrame) -> DataFrame:
    """Pair each account with its owner's most active account on the other site, if there is one."""
    owned = accounts.join(owners, ACCOUNT_KEY).select(
        "person_id", "platform", struct("games", "account", "rating").alias("own")
    )
    site_filters = {
        suffix: col("platform") == site for site, suffix in _SUFFIXES.items()
    }
    by_site = {
        suffix: when(is_site, col("own")) for suffix, is_site in site_filters.items()
    }
    most_active = owned.groupBy("person_id").agg(
        *(F.max(by_site[s]).alias(s) for s in by_site)
    )
    pairs = join_summary(owned, most_active.dropna(), ["person_id"])
    pairs = pairs.withColumns({s: by_site[s].otherwise(col(s)) for s in by_site})
    return pairs.selectExpr(
        "person_id",
        "c.account AS account_c",
        "l.account AS account_l",
        "l.rating - c.rating AS rating_gap",
    ).distinct()


def _compute_trait_weights(
    known_pairs: DataFrame, n_known: int, accounts: DataFrame
) -> dict[str, float]:
    """Weight each trait by how well it separates known pairs from sampled negative pairs.

    The weight is the difference in mean similarity, floored at 0, divided by the summed variances.
    """
    pair_hash = xxhash64("person_id", *_PAIR_KEY)
    window = Window.partitionBy(
        pmod(pair_hash, lit(n_known // BLOCK_SIZE + 1))
    ).orderBy(pair_hash)
    previous = lag(struct("person_id", "account_l")).over(window)
    negative_sample = when(
        previous["person_id"] != col("person_id"), previous["account_l"]
    )
    pairs = known_pairs.withColumn("stranger", negative_sample).selectExpr(
        "account_c", "stack(2, true, account_l, false, stranger) AS (same, account_l)"
    )

    def weight_sql(name: str) -> str:
        positive, negative = (
            f"if({case}, {name}, NULL)" for case in ("same", "NOT same")
        )
        variance = f"var_pop({positive}) + var_pop({negative}) + {MIN_VARIANCE}"
        return f"greatest(avg({positive}) - avg({negative}), 0) / ({variance})"

    weights = (
        _with_evidence(pairs, accounts)
        .selectExpr(*map(weight_sql, EVIDENCE_COLUMNS))
        .first()
    )
    return dict(zip(TRAITS, weights)) if any(weights) else {"name": 1.0}


def _mutual_best_matches(
    accounts: DataFrame, trait_weights: dict[str, float]
) -> DataFrame:
    """Find mutual nearest neighbours across sites using multi-pass sorted blocking.

    Accounts are compared if they sort close together by name, main word, initials, favourite
    opening or rare trigrams. Each ordering acts as a join on its first key, with hot keys split by
    the second key, usually the rating.
    """
    top_opening = "array_max(arrays_zip(map_values(openings), map_keys(openings)))['1']"
    trigram_keys = (
        f"5, string(get(rare, {n})), rating_step" for n in range(RARE_TRIGRAMS)
    )
    blocking_keys = f"""stack({4 + RARE_TRIGRAMS},
        1, account, 0,
        2, main_word, rating_step,
        3, left(main_word, 2), rating_step,
        4, string({top_opening}), rating_step,
        {", ".join(trigram_keys)}
    ) AS (ordering, first_key, second_key)"""
    items = accounts.join(_rare_trigrams(accounts), ACCOUNT_KEY, "left").select(
        lit("accounts").alias("pool"),
        concat_ws(":", *ACCOUNT_KEY).alias("item"),
        col("platform").alias("side"),
        expr(blocking_keys),
        *to_sparse_vector(trait_weights),
    )
    keyed_items = items.dropna(subset="first_key")
    nearest = find_nearest_in_blocks(
        keyed_items, ["first_key", "second_key"], 1, BLOCK_SIZE
    )
    # Item IDs are prefixed with the platform, so the site C account always sorts first.
    pair_ids = (least("item", "neighbour"), greatest("item", "neighbour"))
    pairs = nearest.select(*(split(item_id, ":", 2)[1] for item_id in pair_ids)).toDF(
        *_PAIR_KEY
    )
    return pairs.groupBy(_PAIR_KEY).count().filter(col("count") == 2).drop("count")


def _rare_trigrams(accounts: DataFrame) -> DataFrame:
    """Collect each account's name trigrams that occur on both sites into `rare`, rarest first."""
    trigrams = accounts.select(
        *ACCOUNT_KEY, explode(map_keys("trigrams")).alias("trigram")
    )
    counts = trigrams.groupBy("trigram").agg(
        count("*").alias("uses"), count_distinct_platforms().alias("n")
    )
    shared = join_summary(
        trigrams, counts.filter(col("n") == len(_SUFFIXES)), ["trigram"]
    )
    rarest_first = sort_array(collect_list(struct("uses", "trigram")))["trigram"]
    return materialize(shared.groupBy(ACCOUNT_KEY).agg(rarest_first.alias("rare")))


def _select_platform(df: DataFrame, platform: str) -> DataFrame:
    """Filter to one platform and append its suffix to every column name."""
    platform_df = df.filter(col("platform") == platform).drop("platform")
    return platform_df.toDF(
        *(f"{name}_{_SUFFIXES[platform]}" for name in platform_df.columns)
    )


def _with_evidence(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    c_df = _select_platform(accounts, SITE_C)
    l_df = _select_platform(accounts, SITE_L)
    similarities = (
        bhattacharyya_coefficient(col(f"{trait}_c"), col(f"{trait}_l")).alias(name)
        for trait, name in zip(TRAITS, EVIDENCE_COLUMNS)
    )
    return (
        pairs.join(c_df, "account_c")
        .join(l_df, "account_l")
        .select(*pairs.columns, *similarities)
    )


def _with_labels(pairs: DataFrame, linked_owners: DataFrame) -> DataFrame:
    """Add `label`: 1 if the accounts share an owner, 0 if either is linked elsewhere, else null."""
    c_df = _select_platform(linked_owners, SITE_C)
    l_df = _select_platform(linked_owners, SITE_L)
    pairs_with_owners = pairs.join(c_df, "account_c", "left").join(
        l_df, "account_l", "left"
    )
    same_person = col("person_id_c").eqNullSafe(col("person_id_l")).cast("int")
    label = when(coalesce("person_id_c", "person_id_l").isNotNull(), same_person)
    return pairs_with_owners.groupBy(pairs.columns).agg(F.max(label).alias("label"))


def _with_probability(pairs: DataFrame) -> DataFrame:
    n_labelled, n_positive = pairs.agg(
        count("label"), zeroifnull(F.sum("label"))
    ).first()
    if n_positive in (0, n_labelled):
        # Fitting requires both classes, so fall back to Laplace's rule of succession.
        return pairs.withColumn("probability", lit((n_positive + 1) / (n_labelled + 2)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(EVIDENCE_COLUMNS), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4, probabilityCol="chances"),
        ]
    )
    scored = pipeline.fit(pairs.dropna(subset="label")).transform(pairs)
    return scored.select(
        *pairs.columns, vector_to_array("chances")[1].alias("probability")
    )


def link_accounts_across_sites(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Return likely links between site C and site L accounts, with per-trait similarity scores."""
    tracked = read_input(spark, data_dir, "tracked_players")
    return propose_links(load_games(spark, data_dir), tracked, min_probability)
