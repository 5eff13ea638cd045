"""Physical plans: no Python in the row path, columns pruned and filters pushed to the scan."""

from __future__ import annotations

import pytest

from fanline.jobs import catalog, landed, messages, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    messages.conform_to_schema, messages.route_by_attribute, messages.fan_out_shared_key,
    messages.decode_payload, traffic.flush_window_counts, traffic.late_message_report,
    traffic.heavy_hitter_devices, catalog.apply_destination_schema, landed.write_with_retry,
])
def test_no_python_in_the_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_route_keys_read_only_the_message_id(spark, small):
    plan = _plan(messages.assign_route_key(spark, small))
    assert "ReadSchema: struct<message_id:string>" in plan


def test_tracker_filter_reaches_the_scan(spark, small):
    plan = _plan(traffic.heavy_hitter_devices(spark, small))
    assert "PushedFilters: [IsNotNull(ordering_key)]" in plan
