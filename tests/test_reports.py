"""Approximate daily visitors stay within 5% of the exact distinct count."""

from __future__ import annotations

import pytest

from casebook.plans import views
from compare import duckdb_rows

EXACT = """
SELECT r.report_date, count(DISTINCT a.alien_info_id), count(DISTINCT r.id)
FROM tracking_report r JOIN agent_alien a ON a.id = r.agent_alien_id
GROUP BY r.report_date
"""


@pytest.mark.parametrize("scale", ["sf001", "sf01", "odd"])
def test_estimate_is_close_and_capped(spark, request, scale):
    folder = request.getfixturevalue(scale)
    _, rows = duckdb_rows(EXACT, folder)
    exact = {day: (visitors, reports) for day, visitors, reports in rows}
    got = {r.day: r for r in views.approx_daily_reported_visitors(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (visitors, reports) in exact.items():
        row = got[day]
        assert row.n_reports == reports
        assert row.n_visitors <= row.n_reports
        assert abs(row.n_visitors - visitors) <= 0.05 * visitors
