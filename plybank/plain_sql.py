"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each statement is a `.sql` file next to its query's code. It is written for clarity rather than
scale, and reads the input tables and the shared CTEs in `operators/shared_relations.sql`.
"""

from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make `statement` self-contained."""
    shared_ctes = (files(__package__) / "operators" / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def load_sql(name: str) -> str:
    """Load `<package>/<query>.sql` by name, e.g. `reports/most_wins`, and add the shared CTEs."""
    return with_shared_ctes(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )
