"""The physical plans stay on the JVM and avoid avoidable shuffles."""

from __future__ import annotations

import pytest

from lotline.operators import repair
from lotline.plans import flow, jobs
from lotline.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_has_no_python_udf(spark, sf001):
    out = flow.evaluate(flow.FlowInputs.from_dir(spark, sf001))
    for df in (out.classified, out.audit, out.fact, out.inventory):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_prefix_repair_is_a_broadcast_hash_join(spark, sf001):
    inputs = flow.FlowInputs.from_dir(spark, sf001)
    text = _plan(repair.repair_listings(flow.staged(inputs), flow.dictionary(inputs)))
    assert "BroadcastHashJoin" in text and "NestedLoopJoin" not in text


def test_inventory_limits_each_vin_before_the_shuffle(spark, sf001):
    inv = flow.evaluate(flow.FlowInputs.from_dir(spark, sf001)).inventory
    inv.explain()
    text = _plan(inv)
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, sf001):
    staged = flow.staged(flow.FlowInputs.from_dir(spark, sf001))
    text = _plan(staged)
    assert "description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_no_job_plans_a_cross_product(spark, sf0001):
    import inspect

    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "published"]
    assert len(names) > 50
    for name in names:
        df = getattr(jobs, name)(spark, sf0001)
        text = _plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


@pytest.mark.parametrize(
    "name",
    ["vin_price_timeline", "daily_quality_report", "check_unique_listing_ids", "make_repair_coverage", "resolution_counts",
     "stale_inventory_listings", "price_direction_changes", "review_outcome_model", "search_inventory", "export_fact_csv_chunks"],
)
def test_reports_read_the_raw_listings_once(spark, sf0001, monkeypatch, name):
    raw = tables.scan_listings(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(tables, "scan_listings", lambda *_: raw.mapInArrow(counted, raw.schema))
    getattr(jobs, name)(spark, sf0001).collect()
    assert read.value == raw.count()
