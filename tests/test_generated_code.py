"""Check that per-ride transformations generate methods small enough for JIT compilation.

HotSpot leaves a method of over 8,000 bytes interpreted, which makes a stage several times slower.
"""

from __future__ import annotations

import re

import pytest

from kerbside.operators.columns import clean_names
from kerbside.plans import cleaning, star
from kerbside.queries import exploration, ingest, warehouse
from kerbside.schemas import RIDE_CSV
from kerbside.sources.deliveries import Delivery
from kerbside.sources.tables import read_table
from tests.datasets import create_session


def ride_export(spark, data_dir):
    records = Delivery(
        read_table(spark, data_dir, "ride_csv_lines"), RIDE_CSV
    ).records()
    return cleaning.recode_rides(clean_names(records))


def raw_ride_export(spark, data_dir):
    return cleaning.clean_rides(
        cleaning.normalize_text(read_table(spark, data_dir, "rides_raw"))
    )


def fact(spark, data_dir):
    staged_dfs = (
        read_table(spark, data_dir, name) for name in ("rides_staged", "drivers_staged")
    )
    return star.fact_rides(
        star.with_rejection_reasons(*staged_dfs).filter("reasons = ''")
    )


@pytest.mark.parametrize(
    "step",
    [
        ride_export,
        raw_ride_export,
        fact,
        ingest.csv_parse_problems,
        exploration.enrich_rides,
        warehouse.oversized_measures,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(
    spark, small_sample_dir, capsys, step
):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    step(session, small_sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
