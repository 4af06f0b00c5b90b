"""Every job with reference SQL returns the same rows and columns as that SQL.

Run over the smallest scale and over the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.reference import reference_sql, reference_sql_names
from tests.conftest import duckdb_over, rows_of

# Jobs whose function name differs from the name of their reference SQL.
JOB_OF = {"payload_accepted": "payload_accepted_flags"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, folder, con, name):
    job = getattr(jobs, JOB_OF.get(name, name))
    result = job(spark, folder)
    expected = con.execute(reference_sql(name))
    assert result.columns == [c[0] for c in expected.description]
    assert rows_of(result.collect()) == rows_of(expected.fetchall())
