"""Approximate distinct driver counts per city, computed from small daily sketches.

Distinct counts aren't additive across days, but HyperLogLog sketches can be merged. Rides are
scanned once to build the daily sketches, and longer periods are rolled up from the stored sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg

from kerbside.operators.columns import drop_null_keys, summarise, unpivot_columns

DAILY_SKETCHES = "daily_driver_sketches"

# 2^14 registers: at most about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_sketches(rides: DataFrame, precision: int = SKETCH_BITS) -> DataFrame:
    """Aggregate rides by city and date into `n_rides` and a HyperLogLog sketch of `drivers`."""
    return summarise(
        drop_null_keys(rides, ["city", "date"]),
        ["city", "date"],
        n_rides="count(*)",
        drivers=hll_sketch_agg("driver_id", precision),
    )


def estimate_active_drivers(sketches: DataFrame) -> DataFrame:
    """Count rides and estimate distinct drivers per city at day, month and year `grain`."""
    id_cols = ["city", "n_rides", "drivers"]
    period_starts = sketches.selectExpr(
        *id_cols,
        "date AS day",
        "trunc(date, 'month') AS month",
        "trunc(date, 'year') AS year",
    )
    return summarise(
        unpivot_columns(period_starts, "grain", "period_start", id_cols),
        ["city", "grain", "period_start"],
        n_rides="sum(n_rides)",
        approx_drivers="hll_sketch_estimate(hll_union_agg(drivers))",
    )
