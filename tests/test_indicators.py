"""Indicator analyses on small hand-built rows."""

from __future__ import annotations

import math

from tablewright.plans import indicators

SCHEMA = ("country_name string, country_code string, indicator_name string, "
          "indicator_code string, value double, year bigint")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_average_age_from_band_shares(spark):
    rows = [("N", "AAA", "band", "SP.POP.0004.MA.5Y", 50.0, 2019),
            ("N", "AAA", "band", "SP.POP.10-14.MA.5Y", 30.0, 2019),
            ("N", "AAA", "band", "SP.POP.80UP.MA.5Y", 20.0, 2019),
            ("N", "AAA", "band", "SP.POP.80UP.MA.5Y", 20.0, 2019),      # exact copy, counted once
            ("N", "AAA", "band", "SP.POP.TOTL.MA.5Y", 99.0, 2019),      # not a band: ignored
            ("N", "AAA", "band", "SP.POP.0004.FE.5Y", 70.0, 2019),      # other sex
            ("N", "AAA", "band", "SP.POP.0004.MA.5Y", 10.0, 2018),      # other year
            ("M", "BBB", "band", "SP.POP.0004.MA.5Y", None, 2019),      # nothing usable: NULL age
            ("M", "BBB", "band", "SP.POP.0509.MA.5Y", float("nan"), 2019)]
    got = [tuple(r) for r in indicators.average_age(_rows(spark, rows)).collect()]
    assert got == [(21.5, "AAA", "N"), (None, "BBB", "M")]
    history = {(r.country_code, r.year, r.sex): r.Avg_AGE
               for r in indicators.average_age_history(_rows(spark, rows)).collect()}
    assert history[("AAA", 2019, "MA")] == 21.5 and history[("AAA", 2019, "FE")] == 1.75
    assert history[("AAA", 2018, "MA")] == 0.25


def test_first_pregnancy_threshold_and_rounding(spark):
    rows = [("N", "AAA", "m", "SP.DYN.SMAM.FE", 15.0, 2013),
            ("M", "BBB", "m", "SP.DYN.SMAM.FE", 20.25, 2013),
            ("O", "CCC", "m", "SP.DYN.SMAM.FE", float("nan"), 2013),
            ("P", "DDD", "m", "SP.DYN.SMAM.FE", 30.0, 2012)]
    got = [tuple(r) for r in indicators.first_pregnancy(_rows(spark, rows)).collect()]
    assert got == [(22.3, "BBB", "M", 2013)]


def test_infant_mortality_keeps_missing_values_last(spark):
    rows = [("N", "AAA", "i", "SP.DYN.IMRT.IN", float("nan"), 2013),
            ("M", "BBB", "i", "SP.DYN.IMRT.IN", 10.04, 2013),
            ("O", "CCC", "i", "SP.DYN.IMRT.IN", 30.05, 2013)]
    got = [tuple(r)[:2] for r in indicators.infant_mortality_rates(_rows(spark, rows)).collect()]
    assert got == [(32.1, "CCC"), (12.0, "BBB"), (None, "AAA")]


def test_series_correlation_joins_on_country_and_year(spark):
    rows = []
    for year, (a, b) in zip(range(2000, 2006), [(1, 9), (1, 2), (2, None), (3, 5), (4, 9), (None, 1)]):
        rows.append(("N", "AAA", "a", "A", None if a is None else float(a), year))
        rows.append(("N", "AAA", "b", "B", None if b is None else float(b), year))
    got = [tuple(r) for r in indicators.series_correlation(_rows(spark, rows), "A", "a", "B", "b")
           .collect()]
    assert math.isclose(got[0][2], 0.963123, rel_tol=1e-6)


def test_repeated_rows_and_missing_codes(spark):
    rows = [("N", "AAA", "x", None, 1.0, 2000), ("N", "AAA", "x", None, 1.0, 2000),
            ("N", "AAA", "x", "", float("nan"), 2000), ("N", "AAA", "x", "", float("nan"), 2000),
            ("N", "AAA", "x", "C", 2.0, 2000)]
    df = _rows(spark, rows)
    copies = {r.indicator_code: r.copies for r in indicators.repeated_rows(df).collect()}
    assert copies == {"": 2, None: 2}
    assert indicators.missing_code_rows(df).count() == 1
