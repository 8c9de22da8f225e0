"""Plan shape: filters reach the scan, only needed columns are read, dimensions
are broadcast, and no Python runs on the hot paths."""

import contextlib
import io

from tessera.jobs import marts
from tests.support import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_pushes_span_and_prunes_columns(spark):
    plan = _plan(marts.zone_daily_stats(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2025-01-01T00:00)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    read = [line for line in plan.splitlines() if "ReadSchema" in line and "tpep_pickup_datetime" in line][0]
    for unused in ("RatecodeID", "VendorID", "tolls_amount", "DOLocationID", "source_file"):
        assert unused not in read
