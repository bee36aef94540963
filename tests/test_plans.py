"""Plan shape: range joins plan as hash joins, never as cartesian or nested-loop joins,
and the purchase side is not shuffled when the interval table is broadcast."""

import os

from basketlens.plans import geo
from tests.conftest import data_root


def _plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tables(spark):
    d = os.path.join(data_root(), "sf0.001")
    return tuple(spark.read.parquet(os.path.join(d, f"{t}.parquet"))
                 for t in ("purchase_events", "ip_networks", "geo_countries"))


def test_country_lookup_is_a_broadcast_hash_join(spark):
    purchases, networks, countries = _tables(spark)
    plan = _plan(spark, geo.purchases_with_country(purchases, networks, countries))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_shuffled_lookup_asks_each_address_once_and_copies_no_interval(spark):
    purchases, networks, countries = _tables(spark)
    plan = _plan(spark, geo.purchases_with_country(purchases, networks, countries, broadcast=False))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Generate" not in plan
    assert "Window" in plan and "HashAggregate" in plan


def test_every_block_report_has_no_cartesian_join(spark):
    purchases, networks, countries = _tables(spark)
    plan = _plan(spark, geo.top_countries_every_block(purchases, networks, countries))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    purchases, networks, countries = _tables(spark)
    plan = _plan(spark, geo.spending_by_country(purchases, networks, countries))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "ip_address" in line]
    assert scans and all("product_name" not in line for line in scans)
