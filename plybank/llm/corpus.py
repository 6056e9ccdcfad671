"""Corpus table schemas and column expressions shared by all operators."""

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from plybank.sources.inputs import get_input_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitised_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_key() -> Column:
    """Build a non-null key from `doc_id` and a text hash, to disambiguate null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether `crc32(string(doc_id)) % num_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(keep: Sequence[str], output_cols: Iterable[str]) -> list[str]:
    """Return the names in `keep` that do not collide with an output column, ignoring case."""
    reserved = {name.lower() for name in output_cols}
    return [name for name in keep if name.lower() not in reserved]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `row_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
