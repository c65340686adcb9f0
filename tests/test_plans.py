"""Physical plans: no Python evaluation, one JSON parse per payload, broadcast dimensions, pruned scans."""

from __future__ import annotations

import re

import pytest

from sluice.plans import audit_reports, telemetry_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [telemetry_reports.gold_batch, telemetry_reports.late_readings,
                                    telemetry_reports.device_latest_reading, audit_reports.principal_activity,
                                    audit_reports.empty_files, telemetry_reports.reporting_gaps])
def test_no_python_evaluation(spark, data_root, report):
    plan = _plan(report(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas)", plan)


def test_payload_parsed_once_and_dimensions_broadcast(spark, data_root):
    plan = _plan(telemetry_reports.gold_batch(spark, f"{data_root}/sf0.01"))
    assert len(re.findall(r"from_json\(", plan)) == 1
    assert "Generate" in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = telemetry_reports.shard_throughput(spark, f"{data_root}/sf0.01")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    read_schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", df._jdf.queryExecution().explainString(mode))
    assert read_schemas and all("seq_no" not in s for s in read_schemas)


def test_gold_stream_plan_has_watermark_below_window_aggregate(spark):
    import tempfile

    from sluice import schemas
    from sluice.sources.tables import stream_table
    from sluice.streaming.telemetry import gold_frame
    folder = tempfile.mkdtemp(prefix="run-")
    gold = gold_frame(stream_table(spark, folder, schemas.SILVER))
    assert gold.isStreaming
    plan = gold._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" in plan and "Aggregate" in plan
    assert plan.index("Aggregate") < plan.index("EventTimeWatermark")  # the watermark sits below the aggregate
    assert not re.search(r"(PythonUDF|EvalPython|InPandas)", plan)
