"""Landing feed audits: rejected records and field profiling to detect schema drift."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    explode_outer,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    schema_of_variant,
    sha1,
    try_variant_get,
    when,
)

from plybank.operators.columns import union_all
from plybank.session import run_concurrently
from plybank.sources import landing
from plybank.sources.inputs import read_input
from plybank.sources.schemas import SITE_C, SITE_L
from plybank.sources.scratch import materialize
from plybank.sources.warehouse import Warehouse

# The documented schemas nest four levels deep, so one pass usually flattens every field.
_LEVELS_PER_PASS = 5


def landing_rejects(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine landed records with no usable games, including those of unlisted players.

    `reason` is `empty`, `not_an_object` (truncated text, HTML, an array) or `no_games` (an object
    without a games array or game id, such as an error message). The body is kept unchanged.
    """
    warehouse = Warehouse.at(spark, output_root)
    validated = {
        SITE_C: landing.judge_archives(read_input(spark, data_dir, "landing_c")),
        SITE_L: landing.judge_feed(read_input(spark, data_dir, "landing_l")),
    }

    def quarantine(platform: str) -> DataFrame:
        table = warehouse.rejects(platform)
        table.append_missing(landing.rejects_of(validated[platform], platform))
        return table.read()

    rejects = union_all(
        run_concurrently(spark, *(partial(quarantine, site) for site in validated))
    )
    return rejects.filter(isnull("game_index")).drop("game_index")


def count_json_fields(records: DataFrame) -> DataFrame:
    """Count the JSON `record`s containing each flattened field, per platform and JSON type.

    Records with the same schema have the same fields, so they are counted per schema before the
    shuffle. Only one sample of each schema is flattened, to any depth.
    """
    schema_samples = records.groupBy(
        "platform", sha1(schema_of_variant("record")).alias("shape")
    ).agg(
        count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        first("record").alias("value"),
    )
    fields = _flatten_leaf_fields(schema_samples).select(
        "platform",
        "shape",
        "records",
        "first_seen",
        array_join("path", "_").alias("field_name"),
        _json_type(col("value")).alias("json_type"),
    )
    totals = (
        fields.select("platform", "shape", "records")
        .distinct()
        .groupBy("platform")
        .agg(F.sum("records").alias("all_records"))
    )
    field_counts = (
        fields.filter(isnotnull("json_type"))
        .distinct()
        .groupBy("platform", "field_name", "json_type")
        .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"))
    )
    share = (col("records") / col("all_records")).alias("share")
    return field_counts.join(totals, "platform").select(
        "platform", "field_name", "json_type", "records", share, "first_seen"
    )


def _flatten_leaf_fields(objects: DataFrame) -> DataFrame:
    """Flatten objects to one row per leaf `path` and `value`; empty objects yield a null value."""
    value = col("value")
    members = try_variant_get(value, "$", "map<string, variant>")
    child_columns = {
        "path": expr("if(key IS NULL, path, array_append(path, key))"),
        "value": when(landing.is_object(value), col("member")).otherwise(value),
    }
    leaves = []
    pending = objects.withColumn("path", array().cast("array<string>"))
    while True:
        for _ in range(_LEVELS_PER_PASS):
            exploded = pending.select(
                "*", explode_outer(members).alias("key", "member")
            )
            pending = exploded.withColumns(child_columns).drop("key", "member")
        flattened = materialize(pending)
        leaves.append(flattened.filter(~landing.is_object(value)))
        pending = flattened.filter(landing.is_object(value))
        if pending.isEmpty():
            return union_all(leaves)


def _json_type(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    return (
        when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
    )


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every game field in both feeds, documented or not, to detect schema drift."""
    archives = landing.judge_archives(read_input(spark, data_dir, "landing_c"))
    lines = landing.judge_feed(read_input(spark, data_dir, "landing_l"))
    games_c = archives.select(lit(SITE_C), "fetched_at", explode("games").alias("game"))
    games_l = lines.filter(isnull("reason")).select(
        lit(SITE_L), "fetched_at", "document"
    )
    records = games_c.filter(landing.is_object(col("game"))).union(games_l)
    return count_json_fields(records.toDF("platform", "fetched_at", "record"))
