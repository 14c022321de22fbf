"""Checks of the loaded indicator warehouse: lookups that are missing, keys that repeat, names that joins mix up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.operators.cleaning import repeated_keys, with_repeat_counts
from tablewright.sources.files import write_files

FACTS, NOTES, TIMES = "health_indicators", "country_series_definition", "series_times"
#: Codes that need a record in a lookup table: name, table and column checked, lookup table and column.
LOOKUP_CHECKS = (
    ("fact_country", FACTS, "country_code", "country_summary", "country_code"),
    ("fact_series", FACTS, "indicator_code", "series_summary", "series_code"),
    ("note_country", NOTES, "country_code", "country_summary", "country_code"),
    ("note_series", NOTES, "series_code", "series_summary", "series_code"),
    ("year_note_series", TIMES, "series_code", "series_summary", "series_code"),
)
FACT_KEY = ("country_code", "indicator_code", "year")


def _failing(tables: Mapping[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """The checked table and the failing rows of every check."""
    out = {}
    for name, table, column, lookup, code in LOOKUP_CHECKS:
        known = tables[lookup].select(F.col(code).alias(column)).distinct()
        out[name] = table, tables[table].join(known, column, "left_anti")
    facts = tables[FACTS]
    out["fact_key"] = FACTS, with_repeat_counts(facts, FACT_KEY, repeated_keys(facts, FACT_KEY))
    shared = facts.groupBy("country_name").agg(F.min("country_code").alias("low"), F.max("country_code").alias("high"))
    out["fact_name"] = FACTS, facts.join(shared.where("low < high"), "country_name", "left_semi")
    return out


def check_warehouse(tables: Mapping[str, DataFrame], failures: str) -> DataFrame:
    """One row per check: ``check_name``, ``rows_checked`` and ``violations``.

    The failing rows of each check are written to a folder of its name below ``failures``, and counted on the way.
    """
    sizes = {name: tables[name].count() for name in (FACTS, NOTES, TIMES)}
    rows = []
    for name, (table, failing) in _failing(tables).items():
        seen = Observation(name)
        write_files(failing.observe(seen, F.count(F.lit(1)).alias("rows")), f"{failures}/{name}")
        rows.append((name, sizes[table], int(seen.get["rows"])))
    spark = tables[FACTS].sparkSession
    return spark.createDataFrame(rows, "check_name string, rows_checked long, violations long")
