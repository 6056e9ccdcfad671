"""Check that each job with an accompanying `.sql` file returns the same result as that query."""

from pathlib import Path

import pytest

import plybank
from plybank.catalog import JOBS
from plybank.plain_sql import load_sql
from tests.support import assert_matches_sql

STATEMENT_NAMES = sorted(
    f"{path.parent.name}/{path.stem}"
    for path in Path(plybank.__file__).parent.glob("*/*.sql")
    if path.stem in JOBS
)


@pytest.mark.parametrize("statement", STATEMENT_NAMES)
def test_job_matches_its_sql(spark, awkward_data, statement):
    job = JOBS[Path(statement).name]
    assert_matches_sql(job(spark, awkward_data), awkward_data, load_sql(statement))
