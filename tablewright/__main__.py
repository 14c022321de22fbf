"""Command line: run the main jobs on a folder of tables.

    python -m tablewright clean-trips --tables DIR --target DIR [--kind KIND] [--format parquet]
    python -m tablewright trip-summary --trips DIR [--format parquet]
    python -m tablewright load-warehouse --extracts DIR --warehouse DIR [--mode errorifexists]
    python -m tablewright indicators --tables DIR
    python -m tablewright salaries --tables DIR
    python -m tablewright word-count --tables DIR --target DIR

Each command prints its reports. ``--master`` picks the Spark master (for
example ``local[8]``); on a cluster leave it to spark-submit.
"""

from __future__ import annotations

import argparse
import logging
import os

from tablewright.plans import indicators, salary, text, trips, warehouse
from tablewright.session import build_session
from tablewright.sources.files import read_files, read_table


def _clean_trips(spark, args) -> None:
    rejects = f"{args.target.rstrip('/')}_rejects"
    result = trips.clean_trips(trips.read_trips(spark, args.tables), args.target, args.kind,
                               fmt=args.format, rejects_target=rejects)
    result.null_fraction(spark).show(100, truncate=False)
    result.stage_counts(spark).show(truncate=False)


def _trip_summary(spark, args) -> None:
    summary = trips.summarise_trips(read_files(spark, args.trips, args.format))
    summary.describe.show(truncate=False)
    summary.mean_distance.show()
    summary.preview.show(truncate=False)
    summary.by_passenger_count.show(100)


def _load_warehouse(spark, args) -> None:
    names = list(warehouse.WORLD_TABLES)
    sources = {n: os.path.join(args.extracts, n) for n in names}
    locations = {n: os.path.join(args.warehouse, n) for n in names}
    warehouse.load_tables(spark, sources, locations, mode=args.mode).show(truncate=False)


def _indicators(spark, args) -> None:
    ind = indicators.read_indicators(spark, args.tables)
    indicators.oldest(ind).show(truncate=False)
    indicators.youngest(ind).show(truncate=False)
    indicators.correlation_matrix(ind).show(100, truncate=False)
    indicators.marriage_beside_mortality(ind).show(truncate=False)


def _salaries(spark, args) -> None:
    people = salary.read_people(spark, args.tables)
    salary.mean_salary_by_country(people).show(truncate=False)
    salary.salary_totals_by_title(people).show(truncate=False)
    salary.top_title(people).show(truncate=False)


def _word_count(spark, args) -> None:
    counts = text.count_words(read_table(spark, args.tables, "documents", ["text"]))
    text.save_word_counts(counts, args.target)
    text.read_word_counts(spark, args.target).orderBy("occurrences", ascending=False).show()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("clean-trips")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--kind", default=trips.DEFAULT_KIND)
    p.add_argument("--format", default="parquet", choices=["parquet", "orc", "json"])
    p.set_defaults(run=_clean_trips)

    p = sub.add_parser("trip-summary")
    p.add_argument("--trips", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "orc", "json"])
    p.set_defaults(run=_trip_summary)

    p = sub.add_parser("load-warehouse")
    p.add_argument("--extracts", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    p.set_defaults(run=_load_warehouse)

    for name, run in (("indicators", _indicators), ("salaries", _salaries)):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.set_defaults(run=run)

    p = sub.add_parser("word-count")
    p.add_argument("--tables", required=True)
    p.add_argument("--target", required=True)
    p.set_defaults(run=_word_count)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = build_session(master=args.master)
    try:
        args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
