"""Compare report and mart output with an independent reference model."""

from collections import Counter

import pytest

from dishlake.jobs import discover_jobs
from tests.market_model import MarketReferenceModel
from tests.support import comparable

JOBS_WITH_REFERENCE_MODEL = {
    name: job
    for name, job in discover_jobs().items()
    if hasattr(MarketReferenceModel, name)
}


@pytest.fixture(scope="module")
def model(export) -> MarketReferenceModel:
    return MarketReferenceModel(export)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_MODEL)
def test_rows_match_reference_model(spark, export, model, name):
    expected = Counter(map(comparable, getattr(model, name)()))
    assert expected
    assert (
        Counter(
            map(comparable, JOBS_WITH_REFERENCE_MODEL[name](spark, export).collect())
        )
        == expected
    )
