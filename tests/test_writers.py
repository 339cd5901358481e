"""Every job writer runs on a table folder and leaves readable outputs."""

import inspect
import tempfile

import pytest

from keyline.plans import beer, catalogue, retail, trade_topic, trading, vitals

MODULES = [retail, trading, trade_topic, vitals, catalogue, beer]


def writers():
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("run_") and inspect.isfunction(fn) and fn.__module__ == m.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:3] == ["spark", "tables_dir", "out_dir"]:
                    yield f"{m.__name__.rsplit('.', 1)[-1]}.{name}", fn


@pytest.mark.parametrize("name,fn", list(writers()), ids=lambda x: x if isinstance(x, str) else "")
def test_writer_outputs_are_readable(spark, sf_small, name, fn):
    out = tempfile.mkdtemp(prefix="writer-")
    result = fn(spark, sf_small, out)
    values = list(result.values()) if isinstance(result, dict) else [result]
    paths = [v for v in values if isinstance(v, str)] or [out]
    for path in paths:
        spark.read.parquet(path).count()


def test_rerun_replaces_rows(spark, sf_small):
    from keyline.sources import sinks
    out = tempfile.mkdtemp(prefix="rerun-")
    first = catalogue.run_country_table(spark, sf_small, out)
    n = spark.read.parquet(first).count()
    catalogue.run_country_table(spark, sf_small, out)
    assert sinks.read_latest(spark, out).count() == n
