"""Explicit schemas for every layer. Nothing is inferred, so schema drift cannot affect a job."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SITE_C = "site_c"
SITE_L = "site_l"
PLATFORMS = (SITE_C, SITE_L)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from `bases` followed by `fields`. Duplicate names use the last type given."""
    types = {field.name: field.dataType for base in bases for field in base} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_platform(platform: str) -> str:
    """Return the platform name, or raise `ValueError` if it is not supported."""
    if platform not in PLATFORMS:
        raise ValueError(
            f"unknown platform {platform!r}; choose one of {', '.join(PLATFORMS)}"
        )
    return platform


# Landing layer: fetched payloads and each site's documented JSON fields for a game.

LANDING_C_SCHEMA = struct(fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP_NTZ, body=TEXT)
LANDING_L_SCHEMA = struct(
    line_id=LONG, player=TEXT, fetched_at=TIMESTAMP_NTZ, body=TEXT
)

_SIDE_C_SCHEMA = struct(username=TEXT, rating=LONG, result=TEXT, **{"@id": TEXT})
GAME_JSON_C_SCHEMA = struct(
    url=TEXT,
    start_time=LONG,
    end_time=LONG,
    time_control=TEXT,
    time_class=TEXT,
    rated=BOOLEAN,
    rules=TEXT,
    white=_SIDE_C_SCHEMA,
    black=_SIDE_C_SCHEMA,
    pgn=TEXT,
    fen=TEXT,
    eco=TEXT,
    tournament=TEXT,
    match=TEXT,
)

_SIDE_L_SCHEMA = struct(
    user=struct(name=TEXT, title=TEXT, patron=BOOLEAN, id=TEXT),
    rating=LONG,
    ratingDiff=LONG,
)
GAME_JSON_L_SCHEMA = struct(
    id=TEXT,
    rated=BOOLEAN,
    variant=TEXT,
    speed=TEXT,
    perf=TEXT,
    createdAt=LONG,
    lastMoveAt=LONG,
    status=TEXT,
    winner=TEXT,
    players=struct(white=_SIDE_L_SCHEMA, black=_SIDE_L_SCHEMA),
    opening=struct(eco=TEXT, name=TEXT, ply=LONG),
    moves=TEXT,
    clock=struct(initial=LONG, increment=LONG, totalTime=LONG),
)

# `game_index` is set when a single archive element is rejected rather than the whole record.
REJECTS_SCHEMA = struct(
    platform=TEXT,
    record_id=LONG,
    game_index=INT,
    fetched_at=TIMESTAMP_NTZ,
    reason=TEXT,
    body=TEXT,
)

# Raw layer: one flattened row per game received.

RAW_C_SCHEMA = struct(
    url=TEXT,
    player=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    start_time=LONG,
    end_time=LONG,
    time_control=TEXT,
    time_class=TEXT,
    rated=BOOLEAN,
    rules=TEXT,
    white_username=TEXT,
    white_rating=LONG,
    white_result=TEXT,
    white_at_id=TEXT,
    black_username=TEXT,
    black_rating=LONG,
    black_result=TEXT,
    black_at_id=TEXT,
    pgn=TEXT,
    fen=TEXT,
    eco=TEXT,
    tournament=TEXT,
    match_url=TEXT,
)


def _build_raw_l_schema(numeric_type: DataType) -> StructType:
    return struct(
        id=TEXT,
        player=TEXT,
        fetched_at=TIMESTAMP_NTZ,
        rated=BOOLEAN,
        variant=TEXT,
        speed=TEXT,
        perf=TEXT,
        createdat=LONG,
        lastmoveat=LONG,
        status=TEXT,
        winner=TEXT,
        players_white_user_name=TEXT,
        players_white_user_title=TEXT,
        players_white_user_patron=BOOLEAN,
        players_white_user_id=TEXT,
        players_white_rating=numeric_type,
        players_white_ratingdiff=numeric_type,
        players_black_user_name=TEXT,
        players_black_user_title=TEXT,
        players_black_user_patron=BOOLEAN,
        players_black_user_id=TEXT,
        players_black_rating=numeric_type,
        players_black_ratingdiff=numeric_type,
        opening_eco=TEXT,
        opening_name=TEXT,
        opening_ply=numeric_type,
        moves=TEXT,
        clock_initial=numeric_type,
        clock_increment=numeric_type,
        clock_totaltime=numeric_type,
    )


# Source files store nullable integers as doubles; this library's ingestion keeps them as integers.
RAW_L_SCHEMA = _build_raw_l_schema(DOUBLE)
INGESTED_SCHEMAS = {
    SITE_C: struct(
        RAW_C_SCHEMA,
        fetch_id=LONG,
        game_index=INT,
        account=TEXT,
        archive_year=INT,
        archive_month=INT,
    ),
    SITE_L: struct(_build_raw_l_schema(LONG), line_id=LONG, account=TEXT),
}

# Pull key: the raw table's partition columns, followed by the columns that order pulls in time.
PULL_SCHEMAS = {
    SITE_C: struct(
        account=TEXT,
        archive_year=INT,
        archive_month=INT,
        fetched_at=TIMESTAMP_NTZ,
        fetch_id=LONG,
    ),
    SITE_L: struct(account=TEXT, fetched_at=TIMESTAMP_NTZ),
}
# Metadata recorded in the ledger for each processed pull.
PULL_METADATA_SCHEMA = struct(
    records=LONG, readable=BOOLEAN, max_games=INT, noted_at=TimestampType()
)

# Staging layer: one table per site with common columns, before deduplication.

LINEAGE_SCHEMA = struct(row_id=LONG, loaded_at=TIMESTAMP_NTZ)


def _build_staged_schema(
    rating_type: DataType, **platform_fields: DataType
) -> StructType:
    return struct(
        LINEAGE_SCHEMA,
        game_end_time=TEXT,
        game_end_date=TEXT,
        time_class=TEXT,
        **platform_fields,
        white_username=TEXT,
        white_rating=rating_type,
        black_username=TEXT,
        black_rating=rating_type,
        winner=TEXT,
        termination=TEXT,
        opening=TEXT,
        moves=TEXT,
        platform=TEXT,
    )


STAGED_C_SCHEMA = _build_staged_schema(LONG, rated=BOOLEAN)
STAGED_L_SCHEMA = _build_staged_schema(DOUBLE)

# A staged row from either site, using the star schema's data types.
STAGED_GAME_SCHEMA = struct(
    _build_staged_schema(INT), game_end_time=TIMESTAMP_NTZ, game_end_date=DATE
)

# Star schema: the games fact table and the label column of each dimension.

FACT_SCHEMA = struct(
    game_id=TEXT,
    year=INT,
    game_end_time=TIMESTAMP_NTZ,
    game_end_date=TIMESTAMP_NTZ,
    time_class_id=TEXT,
    white_id=TEXT,
    white_rating=INT,
    black_id=TEXT,
    black_rating=INT,
    winner=TEXT,
    termination=TEXT,
    opening_id=TEXT,
    moves=TEXT,
    platform_id=TEXT,
)

# Incremental loads add extra columns, which are null when read from files written without them.
RECORD_ORIGIN_SCHEMA = struct(loaded_at=TIMESTAMP_NTZ, platform=TEXT, row_id=LONG)
CORRECTABLE_SCHEMA = struct(
    winner=TEXT, termination=TEXT, opening=TEXT, white_rating=INT, black_rating=INT
)
DATED_FACT_SCHEMA = struct(FACT_SCHEMA, load_date=DATE)
FACT_WITH_LINEAGE_SCHEMA = struct(
    DATED_FACT_SCHEMA,
    first_copy=struct(origin=RECORD_ORIGIN_SCHEMA, said=CORRECTABLE_SCHEMA),
    current_copy=RECORD_ORIGIN_SCHEMA,
)

DIMENSION_LABELS = {
    "player": "username",
    "opening": "opening",
    "time_class": "time_class",
    "platform": "platform",
}

# Star schema tables as received from an external warehouse, with an ID on every row.
STORED_STAR_SCHEMAS = {"games": struct(LINEAGE_SCHEMA, FACT_SCHEMA)} | {
    name: struct(row_id=LONG, **{f"{name}_id": TEXT, label_col: TEXT})
    for name, label_col in DIMENSION_LABELS.items()
}

# Reference tables.

TRACKED_PLAYERS_SCHEMA = struct(username=TEXT, platform=TEXT, person_id=LONG)
PLAYER_PROFILES_SCHEMA = struct(
    snapshot_id=LONG,
    platform=TEXT,
    username=TEXT,
    observed_at=TIMESTAMP_NTZ,
    title=TEXT,
    country=TEXT,
    account_status=TEXT,
    bio=TEXT,
)
OPENING_BOOK_SCHEMA = struct(book_id=LONG, eco=TEXT, opening=TEXT, moves=TEXT)
