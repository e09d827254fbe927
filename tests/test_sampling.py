"""Tests for sampling resource budgets, exact sampling and Bernoulli sampling."""

from hashlib import md5

import pytest

from nutriq.errors import PreconditionError
from nutriq.operators import sampling
from nutriq.operators.sampling import ResourceBudget
from tests.odd_tables import EDGE_CASE_CODES
from tests.support import assert_same_rows, column, make_dataframe

CODES = [*EDGE_CASE_CODES, *(f"n{i}" for i in range(3000))]


@pytest.fixture
def products(spark):
    return make_dataframe(spark, "code string", [{"code": code} for code in CODES])


@pytest.mark.parametrize(
    ("budget", "limit"),
    [
        (ResourceBudget(16, 2048, 500_000), ("max_rows", 500_000)),
        (ResourceBudget(16, 2048, 10**7), ("cpu", 800_000)),
        (ResourceBudget(64, 2048, 10**7), ("memory", 818_263)),
        (ResourceBudget(memory_mb=301), ("memory", 468)),
        (ResourceBudget(cores=10, max_rows=500_000), ("cpu", 500_000)),
        (ResourceBudget(), sampling.UNLIMITED),
    ],
)
def test_tightest_limit(budget, limit):
    assert budget.tightest_limit() == limit


@pytest.mark.parametrize("options", [{"max_rows": 0}, {"cores": 0}, {"memory_mb": 300}])
def test_invalid_budget_is_rejected(options):
    with pytest.raises(PreconditionError):
        ResourceBudget(**options)


def test_limit_applies_only_when_row_count_exceeds_it(spark):
    totals_df = make_dataframe(
        spark,
        "total_rows bigint",
        [{"total_rows": total} for total in (0, 100, 101, 1000)],
    )
    sizes_df = sampling.sample_sizes(totals_df, [ResourceBudget(max_rows=100)]).drop(
        "cores", "memory_mb"
    )
    expected = [
        (0, 0, "all", 1.0),
        (100, 100, "all", 1.0),
        (101, 100, "max_rows", 1.0),
        (1000, 100, "max_rows", 0.11),
    ]
    assert_same_rows(sizes_df.collect(), expected)


@pytest.mark.parametrize("sorted_rows", [1, sampling.MAX_SORTED_ROWS])
@pytest.mark.parametrize("target", [0, 1, 700, len(CODES) - 1, len(CODES) + 5])
def test_exact_sample_selects_smallest_hashes(
    products, monkeypatch, sorted_rows, target
):
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", sorted_rows)
    sample_df = products.repartition(5).filter(
        sampling.in_exact_sample(products, target, len(CODES), seed=7)
    )
    hash_ordered_codes = sorted(
        CODES, key=lambda code: md5(f"7:{code}".encode()).hexdigest()
    )
    assert column(sample_df, "code") == sorted(hash_ordered_codes[:target])


def test_bernoulli_sample_depends_on_seed_but_not_partitioning(products):
    def sample_codes(df, seed):
        return column(sampling.bernoulli_sample(df, 1000, len(CODES), seed), "code")

    sample = sample_codes(products, 1)
    assert len(sample) == 1000
    assert sample == sample_codes(products.repartition(3), 1)
    assert len(set(sample) & set(sample_codes(products, 2))) == pytest.approx(
        333, abs=60
    )
