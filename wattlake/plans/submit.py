"""Command-line entry to the batch jobs, for spark-submit.

    spark-submit --py-files wattlake.zip wattlake/plans/submit.py <job> [options]

Every job takes its sources and targets as options. The session's master and
resources come from spark-submit.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wattlake")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("split-years", help="raw consumption -> one ';' CSV dataset per year")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--years", default="2021,2022,2023")
    s = sub.add_parser("match", help="consumption matched to registry addresses, per year")
    s.add_argument("--consumption", required=True)
    s.add_argument("--registry", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--years", default="2021,2022,2023")
    s = sub.add_parser("export-year", help="one year's matched consumption as one CSV file")
    s.add_argument("--consumption", required=True)
    s.add_argument("--registry", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--year", type=int, default=2021)
    s = sub.add_parser("load-warehouse", help="staged years -> warehouse table over JDBC")
    s.add_argument("--staged", required=True)
    s.add_argument("--schema-from", required=True, help="Parquet consumption table giving the types")
    s.add_argument("--url", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    s.add_argument("--properties", default="{}", help="JSON object of JDBC properties")
    s = sub.add_parser("refresh-report", help="republish a warehouse table, in place if same name")
    s.add_argument("--url", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--dest", required=True)
    s.add_argument("--properties", default="{}")
    s.add_argument("--partition-column", help="whole-number column by whose ranges the source is read in parallel")
    s.add_argument("--partitions", type=int, default=8)
    s = sub.add_parser("ingest-feed", help="append records of newly landed feed pages")
    s.add_argument("--pages", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--pages-per-batch", type=int, default=10)
    s.add_argument("--page-files", action="store_true",
                   help="pages landed as JSON files (one page per file) instead of a table")
    s = sub.add_parser("merge-feed", help="merge landed feed pages into the certificate table")
    s.add_argument("--pages", required=True, help="Parquet table of landed pages")
    s.add_argument("--target", required=True, help="certificate table partitioned by key bucket")
    s.add_argument("--buckets", type=int,
                   help="key buckets of a new table (by its rows if not given; an existing table keeps its own)")
    s = sub.add_parser("ingest-certificates", help="landed JSON records -> certificate table by year")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--schema-from", required=True, help="Parquet certificate table giving the fields")
    s.add_argument("--mode", default="append", choices=["overwrite", "append"])
    s = sub.add_parser("load-certificates", help="certificate table -> warehouse table over JDBC")
    s.add_argument("--source", required=True)
    s.add_argument("--schema-from", required=True, help="Parquet certificate table giving the fields")
    s.add_argument("--url", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--mode", required=True, choices=["overwrite", "append"])
    s.add_argument("--properties", default="{}", help="JSON object of JDBC properties")
    s = sub.add_parser("land-lots", help="feed pages -> numbered lots of certificate records")
    s.add_argument("--pages", required=True, help="Parquet table of landed pages")
    s.add_argument("--target", required=True)
    s.add_argument("--dataset", help="with --lot: replace this lot only")
    s.add_argument("--lot", type=int)
    s = sub.add_parser("segment", help="cluster new-build certificates with the best k")
    s.add_argument("--tables", required=True)
    s.add_argument("--target", required=True)
    s = sub.add_parser("report", help="per-address energy report of a folder of tables")
    s.add_argument("--tables", required=True)
    s.add_argument("--target", required=True)
    return p


def main(argv=None) -> int:
    from wattlake.plans import certificate_ingest, energy_reports, feed, segmentation, staging
    from wattlake.schemas import CONSUMPTION_COLUMNS
    from wattlake.session import build_session
    from wattlake.streaming.ingest import ingest_incremental, ingest_page_files_incremental

    logging.basicConfig(level=logging.INFO)
    args = _parser().parse_args(argv)
    own = SparkSession.getActiveSession() is None
    spark = build_session(f"wattlake-{args.job}")
    if args.job == "split-years":
        years = [int(y) for y in args.years.split(",")]
        print(json.dumps(staging.split_by_year(spark, args.source, args.target, years)))
    elif args.job == "match":
        years = [int(y) for y in args.years.split(",")]
        print(json.dumps(staging.stage_matched(spark, args.consumption, args.registry,
                                               args.target, years)))
    elif args.job == "export-year":
        print(staging.export_year(spark, args.consumption, args.registry, args.target, args.year))
    elif args.job == "load-warehouse":
        source: StructType = spark.read.parquet(args.schema_from).select(*CONSUMPTION_COLUMNS).schema
        schema = staging.staged_schema_of(source)
        staging.load_warehouse(spark, args.staged, schema, args.url, args.table,
                               json.loads(args.properties), args.mode)
    elif args.job == "refresh-report":
        staging.refresh_report_table(spark, args.url, args.source, args.dest, properties=json.loads(args.properties),
                                     partition_column=args.partition_column, partitions=args.partitions)
    elif args.job == "ingest-feed":
        ingest = ingest_page_files_incremental if args.page_files else ingest_incremental
        print(ingest(spark, args.pages, args.target, args.checkpoint, args.pages_per_batch))
    elif args.job == "merge-feed":
        pages = spark.read.parquet(args.pages)
        feed.upsert_into(spark, args.target, feed.feed_records(pages), args.buckets)
    elif args.job == "ingest-certificates":
        schema = certificate_ingest.declared_fields(spark.read.parquet(args.schema_from).schema)
        print(json.dumps(certificate_ingest.ingest_certificates(spark, args.source, args.target, args.mode, schema)))
    elif args.job == "load-certificates":
        schema = certificate_ingest.declared_fields(spark.read.parquet(args.schema_from).schema)
        certificate_ingest.load_certificates(spark, args.source, schema, args.url, args.table, args.mode,
                                             json.loads(args.properties))
    elif args.job == "land-lots":
        pages = spark.read.parquet(args.pages)
        if args.lot is None:
            certificate_ingest.land_lots(pages, args.target)
        else:
            certificate_ingest.land_lot(pages, args.target, args.dataset, args.lot)
    elif args.job == "segment":
        labelled, scores = segmentation.segment(spark, args.tables)
        labelled.write.mode("overwrite").parquet(args.target)
        print(json.dumps(scores))
    elif args.job == "report":
        energy_reports.address_energy_report(spark, args.tables).write.mode("overwrite") \
            .parquet(args.target)
    if own:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
