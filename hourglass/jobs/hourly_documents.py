"""Hourly page-view documents as a batch job.

    python -m hourglass.jobs.hourly_documents --count 1000000 --nfiles 48 \\
        --input /data/page_views --output /data/hourly_documents

reads ``{input}/{count}-{nfiles}`` (page views, plain or partitioned Parquet), builds the
hourly rollup documents and writes them as JSON lines to ``{output}/{count}-{nfiles}``,
replacing earlier output. The session time zone is UTC.
"""

from __future__ import annotations

import argparse
import time

from hourglass.plans.documents import run_documents_job
from hourglass.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--count", type=int, required=True, help="number of page-view records of the input set")
    p.add_argument("--nfiles", type=int, required=True, help="number of files of the input set")
    p.add_argument("--input", required=True, help="root folder of the input sets")
    p.add_argument("--output", required=True, help="root folder of the document sets")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = p.parse_args(argv)
    spark = build_session(master=args.master, app_name="hourly-documents")
    started = time.time()
    target = run_documents_job(spark, args.input, args.output, args.count, args.nfiles)
    print(f"wrote {target} in {time.time() - started:.1f}s")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
