"""Every job whose result plain SQL can state agrees with its DuckDB statement.

Run over the smallest staged tables and over the odd tables (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from staged import data_root, duck_over
from frames import diff

from staffwise import jobs
from staffwise.statements import available, statement

ORDERED = {
    "report_by_department", "report_by_age_band", "report_by_seniority", "salary_band_distribution",
    "pay_position_distribution", "department_headcount", "age_band_headcount", "preview_head",
    "salary_histogram", "profile_distinct", "mean_salary_by_age_band", "salary_band_ranking",
}
# DuckDB adds salaries as DOUBLE, so on an exact half-cent tie its rounded means may be
# one cent off; only these means are compared within a cent.
REPORTS = {"report_by_department", "report_by_age_band", "report_by_seniority"}
JOBS = [name for name in available() if callable(getattr(jobs, name, None))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, name, folder):
    path = os.path.join(data_root(), folder)
    expected = duck_over(path).execute(statement(name)).df()
    got = getattr(jobs, name)(spark, path).toPandas()
    if name in REPORTS:
        means = got.pop("stipendio_medio"), expected.pop("stipendio_medio")
        assert np.allclose(*(m.astype(float) for m in means), rtol=0, atol=0.0100001, equal_nan=True)
    tolerance = 0.0100001 if name == "report_bundle" else 1e-9
    assert diff(got, expected, ordered=name in ORDERED, abs_tol=tolerance) == []
