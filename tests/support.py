"""Test data builders and result comparison helpers. All generated rows are synthetic."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plybank.operators.games import union_staging_tables, deduplicate_games
from plybank.plain_sql import with_shared_ctes
from plybank.sources.inputs import INPUT_SCHEMAS

_id_counter = count(10**9)


def june_datetime(day, hour=6):
    return datetime(2021, 6, day, hour)


def to_epoch_seconds(text):
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def staged(white="ann", black="bob", winner="white", end=None, **columns):
    """Build a staging row. The default `end` advances a second per row, so games are distinct."""
    row_id = next(_id_counter)
    end = end or str(datetime(2020, 6, 1) + timedelta(seconds=row_id % 10**9))
    return {
        "row_id": row_id,
        "loaded_at": june_datetime(1),
        "game_end_time": end,
        "game_end_date": end[:10],
        "time_class": "blitz",
        "white_username": white,
        "white_rating": 1500,
        "black_username": black,
        "black_rating": 1500,
        "winner": winner,
        "termination": "resign",
        "opening": "Open Game",
        "moves": "e4 e5",
        "platform": "site_l",
    } | columns


def make_archived_game(
    url, white="Ann", black="Bob", end="2021-05-03 10:00:00", **fields
):
    return {
        "url": url,
        "end_time": to_epoch_seconds(end),
        "time_class": "blitz",
        "white": {"username": white, "rating": 1500, "result": "win"},
        "black": {"username": black, "rating": 1400, "result": "resigned"},
    } | fields


def make_landing_c_row(body, player="ann", month="2021/05", at=june_datetime(1)):
    """Build a site C landing row. A list `body` is serialised as a JSON archive of games."""
    return {
        "fetch_id": next(_id_counter),
        "url": f"https://site-c.example/pub/player/{player}/games/{month}",
        "fetched_at": at,
        "body": json.dumps({"games": body}) if isinstance(body, list) else body,
    }


def make_feed_game(
    game_id, white="Ann", black="Bob", end="2021-05-03 10:00:00", **fields
):
    return {
        "id": game_id,
        "lastMoveAt": to_epoch_seconds(end) * 1000 + 999,
        "speed": "blitz",
        "status": "mate",
        "winner": "white",
        "players": {
            "white": {"user": {"name": white}, "rating": 1500},
            "black": {"user": {"name": black}, "rating": 1400},
        },
    } | fields


def make_landing_l_row(body, player="ann", at=june_datetime(1)):
    """Build a site L landing row. A dict `body` is serialised as JSON."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "line_id": next(_id_counter),
        "player": player,
        "fetched_at": at,
        "body": text,
    }


def make_tracked_players(*usernames, person_id=None):
    return [
        {"username": username, "platform": platform, "person_id": person_id}
        for username in usernames
        for platform in ("site_c", "site_l")
    ]


def _make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples. `schema` is an input table name or a DDL string."""
    schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_staged_games_df(spark, rows):
    return union_staging_tables(make_df(spark, "staged_l", rows))


def make_games_df(spark, rows):
    return deduplicate_games(make_staged_games_df(spark, rows))


def write_data_folder(data_dir, tables, base_dir=None):
    """Append a file of the given rows to each input table, after copying any from `base_dir`."""
    for name, schema in INPUT_SCHEMAS.items():
        base_parts = [pq.read_table(base_dir / f"{name}.parquet")] if base_dir else []
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in (*base_parts, _make_arrow_table(schema, tables.get(name, []))):
            pq.write_table(part, table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def values(df, *columns):
    """Collect rows as sorted tuples, nulls last. Return scalars if exactly one column is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(table):
    return sorted(Path(table.path).rglob("*.parquet"))


def _connect(data_dir):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def run_sql(data_dir, statement):
    """Run a DuckDB query against the tables in `data_dir` and the shared CTEs."""
    return _connect(data_dir).execute(with_shared_ctes(statement)).fetchall()


def assert_matches_sql(result_df, data_dir, statement):
    """Compare rows with a DuckDB query as multisets, rounding floats and decimals to 9 significant digits."""

    def normalise_value(value):
        if isinstance(value, float | Decimal):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}")
        return value

    cursor = _connect(data_dir).execute(statement)
    assert [column[0] for column in cursor.description] == result_df.columns
    expected, actual = (
        Counter(tuple(map(normalise_value, row)) for row in rows)
        for rows in (cursor.fetchall(), result_df.collect())
    )
    assert expected, "the input gives this query nothing to do"
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing: {missing[:3]}\nsurplus: {unexpected[:3]}"


@contextmanager
def stopping_at(owner, name, when=lambda *args: True):
    """Inject a failure before calls to `owner.name` matching `when`; expect the block to raise."""
    original = getattr(owner, name)

    def maybe_fail(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, maybe_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def match_table_suffix(suffix):
    """Return a `when` predicate for `stopping_at` that matches a table by its path suffix."""
    return lambda table, *_: table.path.endswith(suffix)
