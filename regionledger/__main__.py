"""Command line: run a job of the package on a Spark session.

    python -m regionledger report --landing DIR --out DIR
    python -m regionledger job NAME --tables DIR [--out DIR]
    python -m regionledger stream {ingest,clean,totals,report} --landing DIR --out DIR [--tables DIR] [--every 1m]
    python -m regionledger list

``report`` runs the whole chain from a landing directory.  ``job`` runs one
table-based job and writes its rows as Parquet to ``--out`` (or shows the
first rows).  ``stream`` processes the files that have landed since the last
run of the same output root, or with ``--every`` keeps running and takes new
files at that interval.  Spark settings come from the usual places
(``spark-submit`` options, ``spark-defaults.conf``); ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from regionledger.plans import audits, clean, pipeline, places, report, totals
from regionledger.sources.revenue import revenue_lookup
from regionledger.sources.tables import REVENUE_TABLE, read_table
from regionledger.streaming import jobs as streams

# Jobs that read the delivered tables, by name.
TABLE_JOBS = {
    "bank_clean": clean.bank_clean,
    "estate_clean": clean.estate_clean,
    "network_clean": clean.network_clean,
    "bank_clean_by_amount": clean.bank_clean_by_amount,
    "split_fields": clean.split_fields_table,
    "field_counts": clean.field_counts,
    "clean_rejects": clean.clean_rejects,
    "amount_rejects": clean.amount_rejects,
    "clean_facts": clean.clean_facts,
    "file_quality": clean.file_quality,
    "address_regions": clean.address_regions,
    "bank_totals": totals.bank_totals,
    "estate_totals": totals.estate_totals,
    "network_totals": totals.network_totals,
    "source_totals": totals.source_totals,
    "province_measures": totals.province_measures,
    "totals_text": totals.totals_text,
    "merge_report": report.merge_report,
    "merge_report_keep": report.merge_report_keep,
    "report_gaps": report.report_gaps,
    "report_text": report.report_text,
    "regional_report_exact": report.regional_report_exact,
    "regional_report_strict": report.regional_report_strict,
    "revenue_lookup": report.revenue_lookup_table,
    "revenue_lookup_audit": report.revenue_lookup_audit,
    "file_manifest": pipeline.file_manifest_table,
    "currency_mix": audits.currency_mix,
    "late_deliveries": audits.late_deliveries,
    "key_variants": audits.key_variants,
    "province_aliases": places.province_aliases,
    "alias_report": places.alias_report,
    "city_report": places.city_report,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m regionledger", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="land, clean, total and merge a landing directory")
    rep.add_argument("--landing", required=True)
    rep.add_argument("--out", required=True)
    job = sub.add_parser("job", help="run one job over the delivered tables")
    job.add_argument("name", choices=sorted(TABLE_JOBS))
    job.add_argument("--tables", required=True)
    job.add_argument("--out")
    stream = sub.add_parser("stream", help="process newly landed files")
    stream.add_argument("kind", choices=["ingest", "clean", "totals", "report"])
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--tables", help="tables holding revenue_lines (report stream only)")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument("--every", help="keep running, one micro-batch per interval (e.g. '1 minute')")
    sub.add_parser("list", help="list the table-based jobs")
    return parser.parse_args(argv)


def start_stream(spark: SparkSession, args: argparse.Namespace):
    """Start the chosen stream on a processing-time trigger; the running query."""
    n, every = args.files_per_batch, args.every
    if args.kind == "ingest":
        return streams.start_ingest_stream(spark, args.landing, args.out, n, every)
    if args.kind == "clean":
        return streams.start_clean_stream(spark, args.landing, args.out, n, every)
    if args.kind == "totals":
        return streams.start_totals_stream(spark, args.landing, args.out, n, every)
    if not args.tables:
        raise SystemExit("the report stream needs --tables for the revenue lookup")
    lookup = revenue_lookup(read_table(spark, args.tables, REVENUE_TABLE))
    return streams.start_report_stream(spark, args.landing, lookup, args.out, n, every)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        print("\n".join(sorted(TABLE_JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"regionledger-{args.command}").getOrCreate()
    if args.command == "report":
        result = pipeline.run_regional_report(spark, args.landing, args.out)
    elif args.command == "job":
        result = TABLE_JOBS[args.name](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return 0
    elif args.every:
        query = start_stream(spark, args)
        query.awaitTermination()
        return 0
    else:
        n = args.files_per_batch
        if args.kind == "ingest":
            result = streams.run_ingest_stream(spark, args.landing, args.out, n)
        elif args.kind == "clean":
            result = streams.run_clean_stream(spark, args.landing, args.out, n)
        elif args.kind == "totals":
            result = streams.run_totals_stream(spark, args.landing, args.out, n)
        else:
            if not args.tables:
                raise SystemExit("the report stream needs --tables for the revenue lookup")
            lookup = revenue_lookup(read_table(spark, args.tables, REVENUE_TABLE))
            result = streams.run_report_stream(spark, args.landing, lookup, args.out, n)
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
