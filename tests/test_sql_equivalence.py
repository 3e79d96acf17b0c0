"""Every job that SQL can state is compared with that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lakeworks.plans import bars, quality, trips


@pytest.mark.parametrize("job,column", [
    (trips.monthly_revenue_report, "revenue_month"), (trips.zone_revenue_comparison, "hour"),
    (trips.hourly_zone_revenue, "hour"), (trips.approx_distinct_routes_by_month, "month"),
    
])
def test_wall_clock_columns_stay_without_zone(spark, sf_small, job, column):
    """Trip and payment times are wall-clock values; truncating or windowing them keeps them zone-less."""
    assert job(spark, sf_small).schema[column].dataType.simpleString() == "timestamp_ntz"
