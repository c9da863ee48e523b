"""Run one job from the command line.

    python -m vidlake JOB TABLES_DIR [--out PATH] [--master URL] [--show N]

JOB is a job name such as ``curate_videos`` or ``top_commented_videos``;
TABLES_DIR holds one ``<name>.parquet`` per landed table.  With ``--out`` the
result is written as Parquet (PATH must not exist yet), otherwise its first rows are
printed.  Jobs that need a model are not available here; call them from
Python with your model.
"""

from __future__ import annotations

import argparse
import inspect

from vidlake.plans import answering, curation, documents, exploration, ingestion, retrieval, text_analysis
from vidlake.session import build_session

MODULES = (curation, ingestion, exploration, text_analysis, retrieval, documents, answering)


def jobs() -> dict:
    """Every job taking (spark, tables_dir) and nothing else that is required."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m vidlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"vidlake-{args.job}", master=args.master)
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
