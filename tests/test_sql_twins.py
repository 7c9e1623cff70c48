"""Every job with a SQL twin returns exactly what its SQL says."""

from __future__ import annotations

import pytest

from bioscope import jobs
from bioscope.plans.sql import QUERIES
from tests.compare import assert_same

# Jobs whose input is prepared by a separate step share their SQL with the
# job they reduce to.
SAME_AS = {
    "replace_collection": "build_targets",
    "upsert_activity_batch": "load_activities_latest",
    "streaming_activity_upsert": "load_activities_latest",
    "streaming_daily_activity_counts": None,
}

NAMES = sorted(n for n in QUERIES if n not in SAME_AS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, release_small, name):
    assert_same(getattr(jobs, name)(spark, release_small), release_small, QUERIES[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, release_odd, name):
    assert_same(getattr(jobs, name)(spark, release_odd), release_odd, QUERIES[name])
