"""Command-line jobs, for ``spark-submit`` or ``python -m mailframe.cli``.

``ingest``  parses mail records (Parquet ``(path, content)`` records, packed
            SequenceFiles, or landed tar archives) into the stored delivery
            table.
``report``  answers the three questions over a stored delivery table and
            prints each section, or publishes them as JSON lines per route.
"""

from __future__ import annotations

import argparse
import sys

from mailframe.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailframe", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="parse mail records into the stored delivery table")
    ingest.add_argument("--source", required=True, help="records, SequenceFiles or archives to read")
    ingest.add_argument("--format", choices=["parquet", "sequencefile", "archives", "landed"], default="sequencefile",
                        help="archives: a table of archive rows; landed: archive files under a folder or glob")
    ingest.add_argument("--destination", required=True, help="folder of the stored delivery table")
    ingest.add_argument("--staging", help="folder for packed SequenceFiles (archives only)")
    ingest.add_argument("--partitions", type=int, default=20, help="output files of the delivery table")
    ingest.add_argument("--strict", action="store_true", help="fail on a record without a readable Date or From")

    report = commands.add_parser("report", help="answer the three questions over a stored delivery table")
    report.add_argument("--source", required=True, help="folder of the stored delivery table")
    report.add_argument("--format", choices=("parquet", "pickled"), default="parquet", help="how the table is stored")
    report.add_argument("--json", help="publish JSON lines per route into this folder instead of printing")
    report.add_argument("--positional", action="store_true", help="write JSON rows as arrays of values")

    parser.add_argument("--checkpoint-dir", help="folder shared by all executors, when spark.checkpoint.dir is not set")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    shared = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, app_name=f"mailframe-{args.command}", **shared)
    if args.command == "ingest":
        from mailframe.plans import ingest
        from mailframe.sources.tables import read_archives, read_records

        if args.format == "landed":
            ingest.ingest_landed_archives(spark, args.source, args.destination, args.partitions, args.strict)
        elif args.format == "archives":
            if not args.staging:
                raise SystemExit("--staging is required for archives")
            ingest.ingest_archive_corpus(read_archives(spark, args.source), args.destination, args.staging,
                                         args.partitions, args.strict)
        else:
            records = read_records(spark, args.source, args.format)
            ingest.ingest_records(records, args.destination, args.partitions, args.strict)
        return 0
    from mailframe.plans import report
    from mailframe.sources.pickles import read_pickled_rows
    from mailframe.sources.tables import read_deliveries

    deliveries = (read_pickled_rows if args.format == "pickled" else read_deliveries)(spark, args.source)
    if args.json:
        report.export_report_json(deliveries, args.json, args.positional)
    else:
        report.mail_report(deliveries, show=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
