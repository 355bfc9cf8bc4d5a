"""Run one job from the shell: ``python -m tracefidelity <job> <data_dir> [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from tracefidelity import commands
from tracefidelity.session import build_session


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(commands, inspect.isfunction)
        if fn.__module__ == commands.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(description="Trace fidelity jobs on Spark")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder with real_packets.parquet, synthetic_packets.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = known[args.job](spark, args.data_dir)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
