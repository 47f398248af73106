"""Write invented page views as input for the hourly documents job.

    python -m hourglass.jobs.generate_page_views --views 10000000 --files 24 --output /data/page_views

writes ``{output}/{views}-{files}``, the folder that the documents job reads for the same numbers.
"""

from __future__ import annotations

import argparse

from hourglass.plans.documents import dataset_path
from hourglass.session import build_session
from hourglass.sources.generator import invented_page_views


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--views", type=int, required=True)
    parser.add_argument("--files", type=int, default=24)
    parser.add_argument("--days", type=int, default=1)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name="generate-page-views")
    invented_page_views(spark, args.views, args.days, args.files).write.parquet(dataset_path(args.output, args.views, args.files))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
