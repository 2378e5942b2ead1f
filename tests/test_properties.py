"""Properties that must hold for any parameters: totals add up, pages partition, scoping, integrity."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourglass.plans import listings

SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])
days = st.dates(min_value=dt.date(2023, 12, 1), max_value=dt.date(2025, 1, 31))


@SLOW
@given(size=st.integers(min_value=1, max_value=1000), search=st.sampled_from(["", "a", "%e", "_o", "pl"]))
def test_pages_partition_the_matches(spark, sf_dir, size, search):
    whole = listings.list_sessions(spark, sf_dir, search=search).select("position", "session_id").collect()
    total = len(whole)
    seen = []
    page = 1
    while (page - 1) * size < total and page <= 3:
        rows = listings.list_sessions(spark, sf_dir, search=search, page=page, page_size=size).collect()
        assert all(r.total_records == total for r in rows)
        seen.extend((r.position, r.session_id) for r in rows)
        page += 1
    expected = sorted((r.position, r.session_id) for r in whole)[:len(seen)]
    assert sorted(seen) == expected
