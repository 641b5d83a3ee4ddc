"""Each single-feature job equals its family's reference SQL narrowed to
the same column."""

from __future__ import annotations

import pytest

from repolens import features
from tests.compare import assert_same

NAMES = list(features.FAMILIES)


def test_every_feature_has_a_job():
    assert len(NAMES) == 46
    assert all(callable(getattr(features, n)) for n in NAMES)


@pytest.mark.parametrize("name", ["num_contributors", "entropy", "compiled_ratio", "num_minor_versions",
                                  "dominant_event_type", "recent_event_density",
                                  "deployment_recency_days", "subscribers_to_stars_ratio"])
def test_feature_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(features, name)(spark, sf001), features.feature_sql(name), sf001, ["repo_id"])
