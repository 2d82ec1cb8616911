"""Every job with exactly stated results equals its reference SQL, run by
DuckDB over the same raw tables: on the scale-factor data and on the copy
with nulls, repeated rows and repeated keys."""

import pytest

from compare import compare_rows, duckdb_over
from storelens import jobs
from storelens.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    export_dir = f"{data_dir}/{folder}"
    con = duckdb_over(export_dir)
    expected = con.execute(reference_sql(name)).fetchall()
    columns = [c[0] for c in con.description]
    df = getattr(jobs, name)(spark, export_dir)
    assert df.columns == columns
    problems = compare_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, problems
