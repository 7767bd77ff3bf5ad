"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from moodtide.plans import jobs, sql, studies
from moodtide.streaming import jobs as stream_jobs
from tests.compare import diff, duckdb_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
#: A comparison of two empty results proves nothing; only these find nothing in sound tables.
MAY_BE_EMPTY = {"label_consistency"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    job = next(getattr(m, name) for m in (jobs, studies, stream_jobs) if hasattr(m, name))
    got = job(spark, d).collect()
    want = duckdb_rows(d, sql.load(name))
    assert want or name in MAY_BE_EMPTY
    assert diff(got, want) == ""


@pytest.mark.parametrize("as_of", ["2024-02-10 00:00:00", "2024-02-15 00:00:00"])
def test_trending_terms_inside_the_stored_range(spark, as_of):
    """Both windows move with the run time."""
    from moodtide.operators import terms
    d = os.path.join(data_root(), "sf0.01")
    messages = spark.read.parquet(os.path.join(d, "messages.parquet"))
    got = terms.trending_terms(messages, as_of).collect()
    want = duckdb_rows(d, sql.load("trending_terms").replace("2024-02-20 00:00:00", as_of))
    assert len(want) > 0
    assert diff(got, want) == ""
