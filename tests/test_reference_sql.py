"""Every job that has a DuckDB statement returns exactly what the statement returns."""

import os

import pytest

from dwell.plans import jobs, reference_sql

from .compare import duck, same

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job", sorted(reference_sql.BY_JOB))
def test_job_matches_statement(spark, dataset, job):
    path, con = dataset
    ok, got, want = same(getattr(jobs, job)(spark, path), con, reference_sql.statement(job))
    if not ok:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        pytest.fail(f"{job}: {len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
