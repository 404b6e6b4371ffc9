"""Command line: run the cleaning job or one report on a folder of quote tables.

    python -m tidyrates clean  DATA_DIR [--out OUT_DIR] [--as-of YYYY-MM-DD]
    python -m tidyrates report DATA_DIR NAME [--cleaned TABLE] [--out OUT_DIR] [--as-of YYYY-MM-DD]

``clean`` writes the quarantine, cleaned (partitioned by year), rejects and
audit tables and prints their paths.  ``report`` exports one of the monthly or
annual reports as tab-separated text, from a cleaned table if one is given.  Output goes under ``--out`` or under
the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tidyrates.config import CleaningConfig
from tidyrates.plans import cleaning_jobs, report_jobs

REPORTS = {
    "monthly_average_rates": report_jobs.monthly_average_rates,
    "annual_change_report": report_jobs.annual_change_report,
    "annual_reciprocal_change_report": report_jobs.annual_reciprocal_change_report,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidyrates")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "report"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        if name == "report":
            p.add_argument("name", choices=sorted(REPORTS))
            p.add_argument("--cleaned", default=None)
        p.add_argument("--out", default=None)
        p.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)
    config = CleaningConfig()
    if args.as_of:
        config = replace(config, as_of=date.fromisoformat(args.as_of))
    spark = SparkSession.builder.appName(f"tidyrates-{args.command}").getOrCreate()
    if args.command == "clean":
        paths = cleaning_jobs.run_cleaning(spark, args.data_dir, config, args.out)
        print(json.dumps(paths, indent=2))
        audit = spark.read.parquet(paths["audit"]).orderBy("step_no")
        audit.show(truncate=False)
    else:
        report = REPORTS[args.name](spark, args.data_dir, config, out_dir=args.out, cleaned=args.cleaned)
        print(f"{report.count()} rows exported")


if __name__ == "__main__":
    main()
