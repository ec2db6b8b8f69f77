"""Each question equals its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, duckdb_rows
from flightlens.plans import catalog
from flightlens.plans.reference_sql import available, reference_sql

CHECKED = [n for n in available() if n in catalog.QUESTIONS]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_question_matches_reference_sql(spark, name, scale):
    from compare import data_root

    data_dir = str(data_root() / scale)
    got = catalog.QUESTIONS[name](spark, data_dir)
    expected = duckdb_rows(data_dir, reference_sql(name))
    assert_same_rows(got, expected)
