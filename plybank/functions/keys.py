"""Key expressions for games and accounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnotnull, lit, lower, sha1, trim, when

from plybank.functions.times import format_timestamp


def has_game_key() -> Column:
    """Check that the game key columns (end time and both usernames) are all non-null."""
    return (
        isnotnull("game_end_time")
        & isnotnull("white_username")
        & isnotnull("black_username")
    )


def game_natural_key(twelve_hour_clock: bool = False) -> Column:
    """Concatenate the end time, white username and black username; null if any is null.

    The key excludes the platform, so a game reported by both sites counts as one game.
    """
    end_time = format_timestamp(col("game_end_time"), twelve_hour_clock)
    return concat(end_time, "white_username", "black_username")


def game_id(twelve_hour_clock: bool = False) -> Column:
    """Return the games fact table's surrogate key: the natural key's SHA-1 in lower-case hex."""
    return sha1(game_natural_key(twelve_hour_clock))


def game_key_parts() -> list[Column]:
    """Return a composite key that is equivalent to `game_id` but cheaper to shuffle and sort."""
    return [col("game_end_time"), concat("white_username", "black_username")]


def normalise_username(username: Column | str) -> Column:
    """Trim and lower-case a username to match how the sites compare them."""
    return lower(trim(username))


def safe_folder_name(name: Column) -> Column:
    """Return `name` if it is a portable directory name, otherwise `~` followed by its hash."""
    is_safe = name.rlike(r"\A[a-z0-9_-]{1,100}\z")
    return when(is_safe, name).otherwise(concat(lit("~"), sha1(name)))
