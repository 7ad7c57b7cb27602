"""Test that every job with a reference SQL statement returns exactly the same result as that statement."""

from itertools import product

import pytest

from refrain import plans
from refrain.plans.statements import load_statements
from tests.comparing import assert_same_table, run_sql
from tests.helpers import run_concurrently

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_case(session, case):
        job, dataset = case
        return getattr(plans, job)(session, data_dirs[dataset]).toArrow(), run_sql(
            data_dirs[dataset], STATEMENTS[job]
        )

    return run_concurrently(
        spark, [(case["job"], case["data"]) for case in cases], run_case
    )


@pytest.mark.parametrize(
    ("data", "job"),
    list(product(["small_data", "awkward_data", "empty_data"], STATEMENTS)),
)
def test_job_matches_reference_sql(results, data, job):
    actual, expected = results[job, data].result()
    assert len(expected) > 0 or data == "empty_data"
    assert_same_table(actual, expected)
