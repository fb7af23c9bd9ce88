"""Run one corpus report: `python -m chalkline.llm REPORT DATA_DIR OUTPUT_DIR`."""

import argparse
from collections.abc import Sequence

from chalkline import llm
from chalkline.catalog import discover_queries
from chalkline.session import build_session
from chalkline.sinks.published import Export
from chalkline.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    reports = discover_queries(llm)
    parser = argparse.ArgumentParser(
        prog="chalkline.llm", description="Publish a corpus report."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = build_session(f"chalkline {args.report}")
    export = Export(spark, f"{args.output_dir}/{args.report}")
    with scratch_space(spark):
        export.replace(reports[args.report](spark, args.data_dir))
    print(export.folder())


if __name__ == "__main__":
    main()
