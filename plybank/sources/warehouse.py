"""Warehouse layout: the single source of truth for table locations under an output root."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plybank.sources import files, journal, schemas
from plybank.sources.inputs import (
    INPUT_SCHEMAS,
    STAGING_TABLES,
    get_ingested_path,
    get_input_path,
)
from plybank.sources.scratch import create_scratch_folder
from plybank.sources.table import Table


class IncompleteStarError(RuntimeError):
    """Raised when a write to the star schema was interrupted or is still in progress."""


@dataclass(frozen=True)
class Warehouse:
    """A catalog of the tables stored under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at `root`, or a temporary one in the shared scratch directory."""
        return cls(
            spark,
            (
                str(root).rstrip("/")
                if root
                else create_scratch_folder(spark, "warehouse")
            ),
        )

    def table(self, name: str, schema: StructType, **layout: tuple[str, ...]) -> Table:
        """Return the table at a path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", schema, **layout)

    def raw(self, platform: str) -> Table:
        """Return a site's raw games table, partitioned by account and, for site C, archive month."""
        path = get_ingested_path(self.root, platform)
        archive_cols = (
            ("archive_year", "archive_month") if platform == schemas.SITE_C else ()
        )
        schema = schemas.INGESTED_SCHEMAS[platform]
        return Table(self.spark, path, schema, partition_by=("account", *archive_cols))

    def pulls(self, platform: str, step: str = "ingested") -> Table:
        """Return the ledger of a site's pulls processed by `step`, used to avoid reparsing them."""
        key_schema = schemas.PULL_SCHEMAS[schemas.require_platform(platform)]
        schema = schemas.struct(key_schema, schemas.PULL_METADATA_SCHEMA)
        return self.table(
            f"progress/{step}_pulls/{platform}", schema, key=tuple(key_schema.names)
        )

    def staging(self, platform: str) -> Table:
        """Return a site's staging table of normalised games, before deduplication.

        Table names match those in an input data directory, so reports can read from this root.
        """
        name = STAGING_TABLES[schemas.require_platform(platform)]
        return Table(self.spark, get_input_path(self.root, name), INPUT_SCHEMAS[name])

    @property
    def fact(self) -> Table:
        """The games fact table, partitioned for queries that filter by year and time class."""
        return self.table(
            "star/games",
            schemas.FACT_SCHEMA,
            key=("game_id",),
            partition_by=("year", "time_class_id"),
            sort_by=("game_end_time",),
        )

    @property
    def dated_fact(self) -> Table:
        """The fact table with `load_date`, the date of the load that inserted each game."""
        return replace(self.fact, schema=schemas.DATED_FACT_SCHEMA)

    @property
    def traced_fact(self) -> Table:
        """The fact table with all load and lineage columns, so rewrites preserve every column."""
        return replace(self.fact, schema=schemas.FACT_WITH_LINEAGE_SCHEMA)

    def dimension(self, name: str) -> Table:
        """Return the `player`, `opening`, `time_class` or `platform` dimension table."""
        columns = {
            f"{name}_id": schemas.TEXT,
            schemas.DIMENSION_LABELS[name]: schemas.TEXT,
        }
        return self.table(
            f"star/{name}", schemas.struct(**columns), key=(f"{name}_id",)
        )

    @property
    def star(self) -> dict[str, Table]:
        """The fact table and the four dimension tables, keyed by name."""
        dimensions = {name: self.dimension(name) for name in schemas.DIMENSION_LABELS}
        return {"games": self.fact} | dimensions

    @property
    def traced_star(self) -> dict[str, Table]:
        """The star schema with the fact table's lineage columns, for jobs that rewrite rows."""
        return self.star | {"games": self.traced_fact}

    def rejects(self, platform: str) -> Table:
        """Return the quarantine table for a site's landing records that contain no valid game."""
        name = f"quarantine/landing_{schemas.require_platform(platform)}"
        return self.table(name, schemas.REJECTS_SCHEMA, key=("record_id", "game_index"))

    @property
    def keyless(self) -> Table:
        """The quarantine table for staged rows with an incomplete game key.

        Rows are keyed by content and load time because each staging run reassigns `row_id`.
        """
        key = tuple(
            name for name in schemas.STAGED_GAME_SCHEMA.names if name != "row_id"
        )
        return self.table(
            "quarantine/keyless_games", schemas.STAGED_GAME_SCHEMA, key=key
        )

    def publish(self, name: str, df: DataFrame, **layout: tuple[str, ...]) -> DataFrame:
        """Overwrite the derived table `marts/<name>` with `df` and return the written rows."""
        table = self.table(f"marts/{name}", df.schema, **layout)
        table.overwrite(df)
        return table.read()

    def has_star(self) -> bool:
        """Return whether a star schema exists, excluding an incomplete initial build."""
        return self.fact.exists() and not self._first_build_is_open()

    @contextmanager
    def first_build(self) -> Iterator[None]:
        """Mark the star schema as incomplete while the initial build writes its tables in place."""
        files.touch(self.spark, f"{self.root}/star/_BUILD_STARTED")
        yield
        files.touch(self.spark, f"{self.root}/star/_BUILD_FINISHED")

    def recover_star(self) -> None:
        """Complete any interrupted rewrite of the star schema."""
        journal.recover(*self.traced_star.values())

    def require_star_for_writing(self) -> None:
        """Ensure the star schema is either complete or absent before a job adds to it."""
        self.recover_star()
        self._refuse_half_built_star()

    def register_star(self) -> None:
        """Register the temp views `games`, `player`, `opening`, `time_class` and `platform`.

        Raises `IncompleteStarError` to prevent queries from reading partially written tables.
        """
        self._refuse_half_built_star()
        if journal.find_pending_journals(self.fact):
            raise IncompleteStarError(
                f"{self.root} is half rewritten; wait, or run recover_star"
            )
        if not self.fact.exists():
            raise FileNotFoundError(f"no star schema has been built under {self.root}")
        for name, table in self.star.items():
            table.read().createOrReplaceTempView(name)

    def _first_build_is_open(self) -> bool:
        return files.children(self.spark, f"{self.root}/star", "_BUILD_") == [
            "_BUILD_STARTED"
        ]

    def _refuse_half_built_star(self) -> None:
        if self._first_build_is_open():
            raise IncompleteStarError(
                f"the first build under {self.root} has not ended; build again"
            )
