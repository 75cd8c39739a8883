"""Check that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest

from logweir.plans import health, security
from tests.compare import connect_duckdb, collect_rows


@pytest.fixture(params=["sample", "large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_sources_are_within_five_percent(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        by_shard = connection.sql(
            f"SELECT shard, list(source) FROM ({security.FAILURES_SQL}) GROUP BY shard"
        )
        sources = dict(by_shard.fetchall())
    days = {shard: datetime.strptime(shard, "%Y%m%d") for shard in sources}
    estimates = collect_rows(security.approx_distinct_sources(spark, data_dir))
    assert sorted(shard for shard, *_ in estimates) == sorted(sources)
    for shard, failure_count, daily_estimate, weekly_estimate in estimates:
        weekly_sources = {
            src
            for other in days
            if 0 <= (days[shard] - days[other]).days < 7
            for src in sources[other]
        }
        assert failure_count == len(sources[shard])
        assert daily_estimate == pytest.approx(
            len(set(sources[shard])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_sources), rel=0.05, abs=2)


def test_approx_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for _, received_at, lag in connection.sql(
            f"{health.LAGS_SQL} ORDER BY lag_ms"
        ).fetchall():
            lags[received_at.date()].append(lag)
    estimates = collect_rows(health.approx_lag_quantiles(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(lags)
    for day, count, *quantiles in estimates:
        assert count == len(lags[day])
        for prob, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            low = max(math.floor((prob - 0.002) * count), 1)
            high = min(math.ceil((prob + 0.002) * count), count)
            assert lags[day][low - 1] <= estimate <= lags[day][high - 1]
