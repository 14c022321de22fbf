"""Warehouse loads from small hand-written CSV extracts."""

from __future__ import annotations

import datetime
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.plans import warehouse
from tablewright.plans.warehouse import (
    FACT_SPEC,
    TableSpec,
    extract_schema_report,
    load_table,
    load_tables,
    prepare_load,
    read_loaded,
    year_slice,
)
from tablewright.session import scratch_path
from tablewright.sources.files import read_csv, read_files, write_csv

FACT_CSV = """country_name,country_code,indicator_name,indicator_code,value,year
"Name, Province",AAA,Infant deaths,SP.DYN.IMRT.IN,12.5,2013
"Name, Province",AAA,Infant deaths,SP.DYN.IMRT.IN,12.5,2013
Other,BBB,Infant deaths,SP.DYN.IMRT.IN,,2013
Other,BBB,Infant deaths,,3.0,2013
Other,BBB,Infant deaths,,3.0,2013
Other,BBB,Spending,SH.XPD.CHEX.PC.CD,NaN,2012
Other,BBB,Spending,SH.XPD.CHEX.PC.CD,NaN,2012
Other,BBB,Spending,SH.XPD.CHEX.PC.CD,7.25,19
"""

NOTES_CSV = '''series_code,description
A,"first line
second line"
A,"first line
second line"
B,plain
'''


def _last_run(location):
    """The folder of the table's last load."""
    folder = location.replace("file:", "")
    return os.path.join(folder, max(name for name in os.listdir(folder) if name.startswith("run-")))


def _write(spark, name, text):
    folder = scratch_path(spark, name)
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    with open(os.path.join(folder.replace("file:", ""), "part-0.csv"), "w") as f:
        f.write(text)
    return folder


def test_fact_load_counts_steps_and_partitions_by_year(spark):
    source = _write(spark, "fact_csv", FACT_CSV)
    location = scratch_path(spark, "fact_table")
    audit = load_table(spark, source, FACT_SPEC, location, quarantine=location + "_q")
    assert (audit.rows_read, audit.rows_distinct, audit.rows_loaded) == (8, 5, 4)
    rows = read_loaded(spark, location)
    assert rows.columns[-1] == "dateYear"
    dates = {r.dateYear for r in rows.collect()}
    assert dates == {datetime.date(2012, 1, 1), datetime.date(2013, 1, 1), None}
    assert read_files(spark, location + "_q").count() == 1
    parts = [p for p in os.listdir(_last_run(location)) if p.startswith("dateYear=")]
    assert "dateYear=2013-01-01" in parts


def test_files_are_sorted_by_the_cluster_column(spark):
    lines = ["country_name,country_code,indicator_name,indicator_code,value,year"]
    for i in range(300):
        lines.append(f"C{i % 7},X{i % 7},n,CODE{(i * 37) % 50:02d},{i}.5,2013")
    source = _write(spark, "fact_sorted_csv", "\n".join(lines) + "\n")
    location = scratch_path(spark, "fact_sorted")
    load_table(spark, source, FACT_SPEC, location)
    folder = os.path.join(_last_run(location), "dateYear=2013-01-01")
    ranges = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            codes = pq.read_table(os.path.join(folder, name)).column("indicator_code").to_pylist()
            assert codes == sorted(codes)
            ranges.append((codes[0], codes[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_existing_table_fails_unless_replacing(spark):
    source = _write(spark, "fact_csv_twice", FACT_CSV)
    location = scratch_path(spark, "fact_twice")
    load_table(spark, source, FACT_SPEC, location, table="fact_twice_test")
    with pytest.raises(AnalysisException):
        load_table(spark, source, FACT_SPEC, location, table="fact_twice_test")
    load_table(spark, source, FACT_SPEC, location, table="fact_twice_test", mode="overwrite")
    assert spark.table("fact_twice_test").count() == 4
    assert read_loaded(spark, location).count() == 4


def test_failed_reload_leaves_the_earlier_table(spark, monkeypatch):
    source = _write(spark, "fact_csv_reload", FACT_CSV)
    location = scratch_path(spark, "fact_reload")
    load_table(spark, source, FACT_SPEC, location, table="fact_reload_test")

    def stops_late(df, spec):
        rows, obs = prepare_load(df, spec)
        return rows.withColumn("value", F.when(F.col("country_code") == "AAA", F.raise_error(F.lit("made to fail"))).otherwise(F.col("value"))), obs

    monkeypatch.setattr(warehouse, "prepare_load", stops_late)
    audit = load_tables(spark, {"facts": source}, {"facts": location}, {"facts": FACT_SPEC}, mode="overwrite", tables={"facts": "fact_reload_test"})
    assert [tuple(r) for r in audit.collect()] == [("facts", 8, None, None)]
    assert spark.table("fact_reload_test").count() == 4
    assert read_loaded(spark, location).count() == 4


def test_extract_is_scanned_once_for_all_outputs(spark, monkeypatch):
    source = _write(spark, "fact_csv_once", FACT_CSV)
    location = scratch_path(spark, "fact_once")
    scanned = spark.sparkContext.accumulator(0)

    def counting(*args, **options):
        def count(batches):
            for batch in batches:
                scanned.add(batch.num_rows)
                yield batch
        extract = read_csv(*args, **options)
        return extract.mapInArrow(count, extract.schema)

    monkeypatch.setattr(warehouse, "read_csv", counting)
    load_table(spark, source, FACT_SPEC, location, quarantine=f"{location}_q", broken=f"{location}_b", profile=f"{location}_p")
    assert scanned.value == 8
    assert {r.row_count for r in read_files(spark, f"{location}_p").collect()} == {8}


def test_broken_records_are_kept_out(spark):
    """Records made up for the test: wrong numbers, missing and extra fields, and line breaks inside quotes."""
    good = ['"Name, ""X""\nProvince",AAA,n,C,1.5,2001', "B,BBB,n,C,,2001", "B,BBB,n,C,NaN,2001"]
    bad = [("B,BBB,n,C,n/a,2001", "bad_number"), ('"B,b",BBB,n,C', "field_count"), ('"B\nb",BBB,n,C,,2001,x', "field_count"), ("B,BBB,n,C,1,20x1", "bad_number")]
    source = _write(spark, "fact_csv_broken", "\n".join([FACT_CSV.split("\n")[0], *good, *(text for text, _ in bad), bad[0][0]]) + "\n")
    location = scratch_path(spark, "fact_broken")
    spec = replace(FACT_SPEC, csv_options={"multiLine": True, "escape": '"'})
    audit = load_table(spark, source, spec, location, broken=f"{location}_b")
    assert (audit.rows_read, audit.rows_broken, audit.rows_loaded) == (8, 5, 3)
    assert sorted(tuple(r) for r in read_files(spark, f"{location}_b").collect()) == sorted([*bad, bad[0]])
    assert 'Name, "X"\nProvince' in {r.country_name for r in read_loaded(spark, location).collect()}


def test_year_slice_reads_one_partition(spark):
    source = _write(spark, "fact_csv_slice", FACT_CSV)
    location = scratch_path(spark, "fact_slice")
    load_table(spark, source, FACT_SPEC, location)
    rows = year_slice(read_loaded(spark, location))
    assert [(r.country_code, r.value) for r in rows.collect()] in (
        [("AAA", 12.5), ("BBB", None)], [("BBB", None), ("AAA", 12.5)])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dateYear" in plan


def test_multi_line_text_and_failed_tables_in_one_run(spark):
    notes = _write(spark, "notes_csv", NOTES_CSV)
    spec = TableSpec("notes", csv_options={"multiLine": True})
    audit = load_tables(spark, {"notes": notes, "missing": notes + "_absent"},
                        {"notes": scratch_path(spark, "notes"), "missing": scratch_path(spark, "m")},
                        {"notes": spec, "missing": spec})
    got = {r.table_name: tuple(r)[1:] for r in audit.collect()}
    assert got["notes"] == (3, 2, 2)
    assert got["missing"][2] is None


def test_extract_schema_is_inferred(spark):
    source = _write(spark, "fact_csv_schema", FACT_CSV)
    got = [(r.column_name, r.data_type) for r in extract_schema_report(spark, source).collect()]
    assert got[-2:] == [("value", "double"), ("year", "int")]


def test_text_comes_back_unchanged_from_a_splittable_extract(spark):
    rows = [(" outer ", "", "first\nsecond\r\nthird", None), ("a,b", 'say "x"', "back\\slash", "\n")]
    source = scratch_path(spark, "odd_text_csv")
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_csv(frame, source)
    assert sorted(map(tuple, read_csv(spark, source, schema=frame.schema).collect()), key=str) == sorted(rows, key=str)
