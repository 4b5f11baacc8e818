"""Each job with a reference SQL formulation returns exactly the same rows."""

import os

import pytest

from shiftframe.plans import jobs
from shiftframe.sql import names, reference_sql
from tests.helpers import duck, norm_rows, spark_rows


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, tables)
    expected = norm_rows(duck(tables).execute(reference_sql(name)).fetchall())
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
