"""Data quality checks that a table's key is non-null and unique."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from plybank.operators.matching import semi_join

MAX_VIOLATIONS_SHOWN = 10
_MAX_DISPLAY_WIDTH = 400


class KeyValidationError(Exception):
    """Raised for null or duplicate keys. `offenders` holds a sample of the invalid rows."""

    def __init__(self, key: str, report: Row, invalid_rows: list[Row]):
        self.report = report
        self.offenders = invalid_rows
        duplicates = report.row_count - report.null_keys - report.distinct_keys
        lines = [
            f"{key} is null in {report.null_keys} rows and repeated in {duplicates}, such as:"
        ]
        super().__init__(
            "\n  ".join(
                lines + [f"{row!s:.{_MAX_DISPLAY_WIDTH}}" for row in invalid_rows]
            )
        )


def build_key_checks(key: Column, rows_per_key: Column) -> list[Column]:
    """Build the not-null and uniqueness aggregates, to be applied to per-key row counts."""
    row_count = zeroifnull(F.sum(rows_per_key))
    null_keys = zeroifnull(F.sum(when(key.isNull(), rows_per_key)))
    return [
        row_count.alias("row_count"),
        null_keys.alias("null_keys"),
        count(key).alias("distinct_keys"),
        (null_keys == 0).alias("not_null_passed"),
        (row_count == count(key)).alias("unique_passed"),
    ]


def require_valid_key(df: DataFrame, key: str) -> int:
    """Return the row count, or raise `KeyValidationError` if `key` has nulls or duplicates."""
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    report = key_counts.agg(*build_key_checks(col(key), col("_rows"))).first()
    if report.not_null_passed and report.unique_passed:
        return report.row_count
    invalid_keys = key_counts.filter(isnull(key) | (col("_rows") > 1))
    raise KeyValidationError(
        key, report, semi_join(df, invalid_keys, [key]).take(MAX_VIOLATIONS_SHOWN)
    )
