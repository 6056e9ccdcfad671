"""Export games to PGN files for chess software, and read PGN files into a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from plybank.functions import moves, pgn
from plybank.functions.keys import game_id
from plybank.functions.results import white_score
from plybank.functions.times import format_date, format_timestamp
from plybank.operators.columns import with_pushdown_barrier
from plybank.operators.games import load_games
from plybank.sources import files
from plybank.sources.warehouse import Warehouse

# Every game in a PGN file starts with this tag, so it is the delimiter for splitting large files.
_FIRST_TAG = '[Event "'
_UNKNOWN = "?"
# Wrap move text to under 80 characters where possible. No line may start with `[` or `%`,
# which parsers treat as a tag or an escape even inside a comment.
_LINE_WRAP_PATTERN = r"(?s)(.{1,79}|.+?)(?: (?![\[%])|\z)"
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\r": " ", "\n": " "}
_COLUMN_TO_TAG = {
    "game_id": "GameId",
    "white_username": "White",
    "black_username": "Black",
    "result": "Result",
    "opening": "Opening",
}


def write_pgn_files(games: DataFrame, warehouse: Warehouse) -> str:
    """Overwrite `marts/pgn` with the games as `.pgn` files, and return the output directory.

    Comments, such as clock times, are preserved. Nulls are written as `?`, and a game without
    a winner as a draw.
    """
    end_time = col("game_end_time")
    result = (
        when(white_score() == 1, "1-0")
        .when(white_score() == 0, "0-1")
        .otherwise("1/2-1/2")
    )
    # The first seven tags, and their order, are prescribed by the PGN standard.
    tags = {
        "Event": concat("time_class", lit(" game")),
        "Site": col("platform"),
        "Date": translate(format_date(end_time), "-", "."),
        "Round": lit("-"),
        "White": col("white_username"),
        "Black": col("black_username"),
        "Result": result,
        "WhiteElo": col("white_rating").cast("string"),
        "BlackElo": col("black_rating").cast("string"),
        "Opening": col("opening"),
        "Termination": col("termination"),
        "EndTime": substring_index(format_timestamp(end_time), " ", -1),
        "GameId": game_id(),
    }
    tag_lines = [_format_tag_line(name, value) for name, value in tags.items()]
    move_text = concat_ws(" ", _add_move_numbers(col("plies")), result)
    pgn_text = concat_ws(
        "\n", *tag_lines, lit(""), regexp_replace(move_text, _LINE_WRAP_PATTERN, "$1\n")
    )
    records = with_pushdown_barrier(
        games, "plies", moves.extract_plies_with_comments(col("moves"))
    ).select(pgn_text)
    output_dir = f"{warehouse.root}/marts/pgn"
    records.write.mode("overwrite").text(output_dir)
    files.change_suffix(warehouse.spark, output_dir, ".txt", ".pgn")
    return output_dir


def read_pgn_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the PGN files at `path` into one row per game, with the game's text in `pgn`.

    Text that does not start with a tag, such as a preamble, is returned with `readable` false.
    """
    record = col("value")
    records = spark.read.text(path, lineSep=f"\n{_FIRST_TAG}").filter(
        record.rlike(r"\S")
    )
    starts_with_tag = record.rlike(r'\A\s*\[\w+ "[^\n]*"\]')
    has_partial_tag = ~starts_with_tag & record.rlike(r'\A[^\n]*"\]')
    pgn_text = when(has_partial_tag, concat(lit(_FIRST_TAG), record)).otherwise(record)
    return records.select(
        pgn_text.alias("pgn"), (starts_with_tag | has_partial_tag).alias("readable")
    )


def _format_tag_line(name: str, value: Column) -> Column:
    for character, replacement in _ESCAPES.items():
        value = replace(value, lit(character), lit(replacement))
    return concat(lit(f'[{name} "'), coalesce(value, lit(_UNKNOWN)), lit('"]'))


def _unescape_tag_value(value: Column) -> Column:
    return nullif(regexp_replace(value, r'\\(["\\])', "$1"), lit(_UNKNOWN))


def _add_move_numbers(plies: Column) -> Column:
    """Prefix the move number to white's plies, and to black's plies that follow a comment."""

    def add_move_number(ply: Column, index: Column) -> Column:
        after_comment = get(plies, index - 1).endswith("}")
        dots = when(index % 2 == 0, ".").when(after_comment, "...")
        return concat_ws(
            " ", concat((shiftright(index, 1) + 1).cast("string"), dots), ply
        )

    return transform(plies, add_move_number)


def pgn_game_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export all games to PGN files under `marts/pgn`, and return the games parsed back from them."""
    output_dir = write_pgn_files(
        load_games(spark, data_dir), Warehouse.at(spark, output_root)
    )
    pgn_text = col("pgn")
    tags = struct(
        *(
            pgn.tag_verbatim(pgn_text, tag).alias(name)
            for name, tag in _COLUMN_TO_TAG.items()
        )
    )
    return with_pushdown_barrier(
        read_pgn_files(spark, output_dir), "tags", tags
    ).select(
        *(
            _unescape_tag_value(col("tags")[name]).alias(name)
            for name in _COLUMN_TO_TAG
        ),
        moves.bare_moves(pgn.move_text(pgn_text)).alias("bare_moves"),
    )
