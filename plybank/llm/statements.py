"""Reference DuckDB SQL for the corpus queries, used by the tests to verify their results."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the SQL statement from `<name>.sql` in this package."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
