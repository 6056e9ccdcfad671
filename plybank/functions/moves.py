"""Parse plies (half-moves, such as `Nf3`) from either site's move text.

Site C includes move numbers and comments; site L lists only plies. Move legality is not checked.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

_PLAIN_PLY = "[A-Za-z][-A-Za-z0-9+#=]*"
_NORMALISED_MOVES = rf"\A{_PLAIN_PLY}(?: {_PLAIN_PLY})*+\z"

_COMMENT = r"\{[^}]*\}"
# Match a token starting with a letter. Putting the letter before the lookbehind is faster.
_PLY = r"[A-Za-z](?<![^\s.].)[^\s.]*"
# The same token rules for text that still contains comments. An unclosed brace is literal text.
_REST_OF_TOKEN = r"[^\s.{]*(?:\{(?![^}]*\})[^\s.{]*)*+"
_NON_PLY = rf"[\s.]+|{_COMMENT}|[^A-Za-z]{_REST_OF_TOKEN}"
_THROUGH_NEXT_PLY = rf"(?:{_NON_PLY})*+[A-Za-z]{_REST_OF_TOKEN}"


def extract_plies(moves: Column) -> Column:
    """Extract the plies as an array; null input returns null.

    Tokens are delimited by whitespace, comments and dots, and a ply is a token that starts with
    a letter. This excludes move numbers, annotation marks and the result.
    """
    return regexp_extract_all(regexp_replace(moves, _COMMENT, " "), lit(_PLY), 0)


def bare_moves(moves: Column) -> Column:
    """Join the plies with single spaces; return '' if there are none and null for null input."""
    return when(moves.rlike(_NORMALISED_MOVES), moves).otherwise(
        array_join(extract_plies(moves), " ")
    )


def extract_plies_with_comments(moves: Column) -> Column:
    """Extract an array of plies with their trailing comments; leading comments go to the first."""
    spaced_text = regexp_replace(
        regexp_replace(moves, _COMMENT, " $0 "), r"\s{2,}|[^\S ]", " "
    )
    cleaned_text = array_join(
        regexp_extract_all(spaced_text, lit(f"{_COMMENT}|{_PLY}"), 0), " "
    )
    ply_pattern = rf"\G ?((?:{_COMMENT} )*+[A-Za-z]\S*(?: {_COMMENT})*+)"
    commented_plies = regexp_extract_all(cleaned_text, lit(ply_pattern), 1)
    return when(moves.rlike(_NORMALISED_MOVES), split(moves, " ")).otherwise(
        commented_plies
    )


def opening_line(moves: Column, depth: int) -> Column:
    """Return the first `depth` plies as normalised move text, skipping comments of any length."""
    return bare_moves(
        regexp_extract(moves, rf"\A(?:{_THROUGH_NEXT_PLY}){{0,{depth}}}+", 0)
    )


def ply_count(normalised_moves: Column) -> Column:
    """Count the plies in normalised move text."""
    space_count = octet_length(normalised_moves) - octet_length(
        replace(normalised_moves, lit(" "))
    )
    return when(normalised_moves != "", space_count + 1).otherwise(0)


def first_plies(normalised_moves: Column, count: Column | int) -> Column:
    """Return the first `count` plies of normalised move text, or all if there are fewer."""
    return call_function("substring_index", normalised_moves, lit(" "), lit(count))


def last_ply(normalised_moves: Column) -> Column:
    """Return the last ply of normalised move text."""
    return substring_index(normalised_moves, " ", -1)
