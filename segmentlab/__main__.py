"""Run one job, as in: python -m segmentlab plans.reports.model_report /data/homes"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from segmentlab.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and show or write its result."""
    parser = argparse.ArgumentParser(prog="segmentlab", description=__doc__)
    parser.add_argument("job", help="the job's module and function within the package")
    parser.add_argument("data_dir", help="the folder that holds the source tables")
    parser.add_argument(
        "--out-dir", help="where the job writes its tables or keeps its stream"
    )
    parser.add_argument(
        "--cache-dir", help="where the job saves an extract or model for reruns"
    )
    parser.add_argument("--result", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)

    dir_kwargs = {
        name: path for name in ("out_dir", "cache_dir") if (path := getattr(args, name))
    }
    try:
        job = pkgutil.resolve_name(f"segmentlab.{args.job}")
        signature = inspect.signature(job)
        signature.bind(spark=None, data_dir=args.data_dir, **dir_kwargs)
    except (AttributeError, TypeError, ValueError) as error:
        parser.error(f"cannot run {args.job}: {error}")
    if "out_dir" in signature.parameters and not args.out_dir:
        parser.error(f"cannot run {args.job}: it writes tables, so it needs --out-dir")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("segmentlab").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **dir_kwargs)
    if args.result:
        result_df.write.parquet(args.result, mode="errorifexists")
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
