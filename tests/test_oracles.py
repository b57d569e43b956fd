"""Every job that SQL can state returns the same rows as its SQL statement."""

from __future__ import annotations

import pytest

from stemtally.plans import jobs, reviews
from stemtally.plans.oracles import oracle_queries

from compare import frames_equal
from conftest import duck, tables_dir

JOB = {
    "balance_classes": jobs.balance_classes_job,
    "double_tracks": reviews.double_tracks,
}

KEYS = {
    "balance_classes": ["file_id", "row_seq", "draw_id"],
}

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, workspace, scale, name):
    fn = JOB.get(name) or getattr(jobs, name)
    got = fn(spark, tables_dir(scale)).toPandas()
    exp = duck(scale).sql(oracle_queries()[name]).df()
    exp = exp[list(got.columns)] if set(got.columns) == set(exp.columns) else exp
    problems = frames_equal(got, exp, KEYS.get(name))
    assert not problems, "\n".join(problems)
