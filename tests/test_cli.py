"""The command-line runner writes a job's result or a writer's outputs."""

import tempfile

from keyline import cli
from keyline.sources import sinks


def test_cli_writes_job_result(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.main(["trading.trade_count_by_symbol", "--tables", sf_small, "--out", out])
    assert sinks.read_latest(spark, out).count() > 0


def test_cli_runs_writer(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-")
    cli.main(["beer.run_beer_routes", "--tables", sf_small, "--out", out])
    routes = sinks.read_latest(spark, f"{out}/sales")
    assert set(r.route for r in routes.select("route").distinct().collect()) <= {
        "domestic", "international"}
