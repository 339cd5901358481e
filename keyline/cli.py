"""Run one job from the command line.

    python -m keyline.cli retail.reward_totals --tables /data/topics --out /data/out/rewards
    python -m keyline.cli retail.run_retail_outputs --tables /data/topics --out /data/out/retail

``JOB`` is ``<plan>.<function>`` from :mod:`keyline.plans` (or
``streaming.<module>.<function>``). A function of ``(spark, tables_dir)`` has
its result written to ``--out`` as Parquet; a ``run_*`` function of
``(spark, tables_dir, out_dir)`` writes its own outputs there.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from keyline.session import build_session
from keyline.sources import sinks


def resolve(job: str):
    module, _, name = job.rpartition(".")
    package = "keyline." + module if module.startswith("streaming") else "keyline.plans." + module
    return getattr(importlib.import_module(package), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plan>.<function>, e.g. retail.reward_totals")
    parser.add_argument("--tables", required=True, help="folder holding <topic>.parquet tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--checkpoint-dir", help="shared folder, when the cluster names none")
    args = parser.parse_args(argv)
    spark = build_session(app=f"keyline {args.job}", checkpoint_dir=args.checkpoint_dir)
    fn = resolve(args.job)
    params = list(inspect.signature(fn).parameters)
    if len(params) >= 3 and params[2] == "out_dir":
        print(fn(spark, args.tables, args.out))
    else:
        print(sinks.write_table(fn(spark, args.tables), args.out))


if __name__ == "__main__":
    main()
