"""Star schema maintenance: deduplicate rows and compact the small files left by appends."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from plybank.operators.matching import semi_join
from plybank.operators.quality import require_valid_key
from plybank.operators.ranking import first_per_key
from plybank.operators.star import count_key_references
from plybank.session import run_concurrently
from plybank.sources import journal
from plybank.sources.schemas import DIMENSION_LABELS
from plybank.sources.upkeep import ROWS_PER_FILE, compact
from plybank.sources.warehouse import Warehouse


def repair_star(warehouse: Warehouse) -> DataFrame:
    """Keep each game's earliest loaded row, and one dimension row per referenced label.

    This cleans up after runs that appended without checking for existing rows. It returns
    `rows_before` and `rows_after` per `table_name`. All tables are validated and then replaced
    through one journal, so an interrupted repair loses no games and can be rerun.
    """
    warehouse.require_star_for_writing()
    star = warehouse.traced_star
    existing = star["games"].read()
    deduplicated = first_per_key(
        existing, ["game_id"], ["load_date", xxhash64(*existing.columns)]
    )
    with journal.changing(*star.values()) as txn:
        games = txn.replace(star["games"], deduplicated)

        def repair_table(name: str) -> tuple[int, int]:
            table = star[name]
            key = star[name].key[0]
            repaired = games
            if name in DIMENSION_LABELS:
                referenced = semi_join(
                    table.read().distinct(), count_key_references(games, name), [key]
                )
                repaired = txn.replace(table, referenced)
            require_valid_key(
                repaired if name == "games" else repaired.dropna(subset=key), key
            )
            return table.read().count(), repaired.count()

        counts = run_concurrently(
            warehouse.spark, *(partial(repair_table, name) for name in star)
        )
    values_sql = ", ".join(
        f"('{name}', {before}L, {after}L)"
        for name, (before, after) in zip(star, counts)
    )
    return warehouse.spark.sql(
        f"VALUES {values_sql} AS repair(table_name, rows_before, rows_after)"
    )


def recover_star(warehouse: Warehouse) -> None:
    """Complete an interrupted rewrite so that reports can read the star schema again."""
    warehouse.recover_star()


def compact_fact(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact the small files left by appends to the fact table, and apply pending updates.

    Partitions that are already compacted are skipped.
    """
    warehouse.require_star_for_writing()
    compact(warehouse.traced_fact, rows_per_file)
