"""Run one named job over a landing folder: ``python -m racelake JOB ROOT [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse
import inspect

from racelake import entrypoints
from racelake.config import local_session


def jobs() -> dict:
    return {
        name: fn for name, fn in vars(entrypoints).items()
        if inspect.isfunction(fn) and fn.__module__ == entrypoints.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding the landing tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    spark = local_session(cores=args.cores)
    df = known[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
