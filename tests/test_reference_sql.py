"""Every report that has reference SQL returns the same rows as DuckDB does
on the same tables."""

import pytest

from flowseq.plans import cleaning, datasets, flows, model, packets, scores
from flowseq.plans.oracles import oracle_queries
from tests.compare import duck_answer, rows_of, spark_rows

MODULES = (flows, cleaning, datasets, scores, model, packets)


def report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    result = report(name)(spark, folder)
    cols, got = spark_rows(result)
    expected = duck_answer(folder, oracle_queries()[name])
    assert list(expected.columns) == cols
    want = rows_of(expected, cols)
    assert len(got) == len(want)
    assert got == want
