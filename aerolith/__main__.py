"""Command line: ``python -m aerolith <job> <input folder> [--out DIR] [--output-root DIR]``.

Runs one job over the raw tables in the input folder and writes its result
as Parquet to ``--out`` (or prints the first rows when no output is given).
Jobs that write layers, bundles, stream state or quarantine tables put them
under ``--output-root`` when given, else under a new folder in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from aerolith.catalog import JOBS
from aerolith.session import build_session

# Names under which jobs accept the folder they write to.
OUTPUT_PARAMETERS = ("layer_root", "out_root", "state_root", "quarantine")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolith")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the raw input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default=None)
    parser.add_argument("--output-root", help="folder for the layers and files a job writes")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    job = JOBS[args.job]
    kwargs = {}
    if args.output_root:
        params = inspect.signature(job).parameters
        for name in OUTPUT_PARAMETERS:
            if name in params:
                kwargs[name] = args.output_root
                break
        else:
            parser.error(f"job {args.job} writes nothing besides its result")
    df = job(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
