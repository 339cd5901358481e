"""Physical plans of the batch jobs: no Python, no Cartesian products, no global windows."""

import contextlib
import inspect
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyline.plans import beer, catalogue, retail, trade_topic, trading, turbines, vitals

MODULES = [retail, trading, trade_topic, vitals, turbines, catalogue, beer]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
SKIP = {"upsert_trade_records"}  # writes a table before it can be planned


def faults(df):
    """Forbidden operators in the plan, and windows over all rows in one partition."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    below = [next((rest for rest in lines[i:] if "Exchange " in rest), "") for i, line in enumerate(lines) if "- Window " in line]
    whole = ["global window" for exchange in below if "SinglePartition" in exchange]
    return whole + [f for f in FORBIDDEN if f in out.getvalue()]


def test_a_global_window_is_found(spark):
    numbered = spark.range(9).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert faults(numbered.where("n > 3")) == ["global window"]


def batch_jobs():
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p in params.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"] and name not in SKIP:
                yield f"{m.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(batch_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_plan_is_distributed_and_jvm_only(spark, sf_small, name, fn):
    assert faults(fn(spark, sf_small)) == []
