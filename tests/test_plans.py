"""Physical plans: no Python evaluation, and no single-task exchange over unaggregated rows."""

from __future__ import annotations

import os

import pytest

from tidemart.duckdb_sql import ORACLE_QUERIES
from tidemart.plans import jobs

PLANNED = sorted(set(ORACLE_QUERIES) | {"monthly_customers_approx"})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The subtree text under each ``Exchange SinglePartition``, down to its first scan."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = []
            for nxt in lines[i + 1:]:
                below.append(nxt)
                if "Scan" in nxt:
                    break
            out.append("\n".join(below))
    return out


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm_and_never_funnels_raw_rows(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for python_node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for subtree in _single_partition_inputs(plan):
        assert any(op in subtree for op in ("Aggregate", "TakeOrderedAndProject", "Limit")), subtree


def test_the_check_sees_single_partition_exchanges(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "sf0.001")
    aggregated = _single_partition_inputs(_plan(jobs.running_sales(spark, folder)))
    assert aggregated and all("Aggregate" in s for s in aggregated)
    raw = jobs.silver_sales(spark, folder).withColumn("n", F.row_number().over(Window.orderBy("sls_ord_num")))
    funnels = _single_partition_inputs(_plan(raw))
    assert funnels and not any(op in funnels[0] for op in ("Aggregate", "TakeOrderedAndProject", "Limit"))
