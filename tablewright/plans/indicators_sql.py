"""Reference SQL for the indicator queries, written for DuckDB over ``health_indicators``.

Each constant states what the Spark query of the same name in
:mod:`tablewright.plans.indicators` returns. Correlations here are computed
the direct way -- by materialising every joined pair and calling ``corr`` --
which is what the Spark version avoids; the tests check that both agree.
"""

from __future__ import annotations

DISTINCT = "WITH d AS (SELECT DISTINCT * FROM health_indicators)\n"


def _exact(v: str, scale_precision: str = "18,8") -> str:
    return f"CASE WHEN isnan({v}) THEN NULL ELSE CAST({v} AS DECIMAL({scale_precision})) END"


def _average_age(year: int | None, sex: str, grouping: str) -> str:
    where = [f"indicator_code LIKE 'SP.POP.%.{sex}.5Y'",
             "regexp_full_match(substr(indicator_code, 8, 2), '[0-9]{2}')"]
    if year is not None:
        where.append(f"year = {year}")
    return f"""
SELECT {grouping},
       CAST(ROUND(SUM((CAST(substr(indicator_code, 8, 2) AS INTEGER) + 2.5)
                      * {_exact('value')}) * 0.01, 2) AS DOUBLE) AS Avg_AGE
FROM d WHERE {" AND ".join(where)}
GROUP BY {grouping}"""


AVERAGE_AGE_BY_COUNTRY = DISTINCT + f"""
SELECT Avg_AGE, country_code, country_name FROM ({_average_age(2019, 'MA', 'country_code, country_name')})
ORDER BY Avg_AGE DESC NULLS LAST, country_code, country_name
"""

FEMALE_AVERAGE_AGE = DISTINCT + f"""
SELECT Avg_AGE, country_code, country_name FROM ({_average_age(2019, 'FE', 'country_code, country_name')})
ORDER BY Avg_AGE DESC NULLS LAST, country_code, country_name
"""

AVERAGE_AGE_BY_COUNTRY_YEAR = DISTINCT + f"""
SELECT country_code, country_name, year, 'MA' AS sex, Avg_AGE
FROM ({_average_age(None, 'MA', 'country_code, country_name, year')})
UNION ALL
SELECT country_code, country_name, year, 'FE' AS sex, Avg_AGE
FROM ({_average_age(None, 'FE', 'country_code, country_name, year')})
"""

OLDEST_COUNTRIES = DISTINCT + f"""
SELECT Avg_AGE, country_code, country_name FROM ({_average_age(2019, 'MA', 'country_code, country_name')})
ORDER BY Avg_AGE DESC NULLS LAST, country_code, country_name LIMIT 20
"""

YOUNGEST_COUNTRIES = DISTINCT + f"""
SELECT Avg_AGE, country_code, country_name FROM ({_average_age(2019, 'MA', 'country_code, country_name')})
ORDER BY Avg_AGE ASC NULLS FIRST, country_code, country_name LIMIT 20
"""


def _summary(source: str, columns: list[str]) -> str:
    stats = [("count", "CAST(COUNT({c}) AS DOUBLE)"), ("mean", "AVG({c})"),
             ("std", "STDDEV_SAMP({c})"), ("min", "CAST(MIN({c}) AS DOUBLE)"),
             ("25%", "QUANTILE_CONT({c}, 0.25)"), ("50%", "QUANTILE_CONT({c}, 0.5)"),
             ("75%", "QUANTILE_CONT({c}, 0.75)"), ("max", "CAST(MAX({c}) AS DOUBLE)")]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS statistic, "
        + ", ".join(f"{expr.format(c=c)} AS {c}" for c in columns)
        + f" FROM {source}" for name, expr in stats)


OLDEST_COUNTRIES_SUMMARY = DISTINCT + f""", top AS (
SELECT Avg_AGE FROM ({_average_age(2019, 'MA', 'country_code, country_name')})
ORDER BY Avg_AGE DESC NULLS LAST, country_code, country_name LIMIT 20)
""" + _summary("top", ["Avg_AGE"])


def _series(code: str, alias: str) -> str:
    return (f"SELECT value AS {alias}, country_name, year FROM d "
            f"WHERE indicator_code = '{code}' AND year > 2000")


INDICATOR_SERIES = DISTINCT + _series("SH.XPD.CHEX.PC.CD", "health_exp")


def _pair_correlation(code_a: str, alias_a: str, code_b: str, alias_b: str) -> str:
    def present(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

    def diag(c: str) -> str:
        return (f"(SELECT CASE WHEN COUNT(x) >= 2 AND MIN(x) < MAX(x) THEN 1.0 END "
                f"FROM (SELECT {present(c)} AS x FROM j))")

    def off() -> str:
        return ("(SELECT CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y) "
                "THEN GREATEST(-1.0, LEAST(1.0, CORR(y, x))) END FROM "
                f"(SELECT {present(alias_a)} AS x, {present(alias_b)} AS y FROM j) "
                "WHERE x IS NOT NULL AND y IS NOT NULL)")

    return DISTINCT + f""", a AS ({_series(code_a, alias_a)}), b AS ({_series(code_b, alias_b)}),
j AS (SELECT a.{alias_a}, b.{alias_b} FROM a JOIN b
      ON a.country_name IS NOT DISTINCT FROM b.country_name AND a.year = b.year)
SELECT '{alias_a}' AS variable, CAST({diag(alias_a)} AS DOUBLE) AS {alias_a},
       CAST({off()} AS DOUBLE) AS {alias_b}
UNION ALL
SELECT '{alias_b}', CAST({off()} AS DOUBLE), CAST({diag(alias_b)} AS DOUBLE)
"""


SURVIVAL_MALE_VS_HEALTH_SPEND = _pair_correlation(
    "SP.DYN.TO65.MA.ZS", "survival_male_65", "SH.XPD.CHEX.PC.CD", "health_exp")
SURVIVAL_FEMALE_VS_HEALTH_SPEND = _pair_correlation(
    "SP.DYN.TO65.FE.ZS", "survival_female_65", "SH.XPD.CHEX.PC.CD", "health_exp")
SURVIVAL_FEMALE_VS_HEALTH_SPEND_PP = _pair_correlation(
    "SP.DYN.TO65.FE.ZS", "survival_female_65", "SH.XPD.CHEX.PC.CD", "health_exp_pp")
MALE_ENROLMENT_VS_UNEMPLOYMENT = _pair_correlation(
    "SE.SEC.NENR.MA", "school_enroll", "SL.UEM.TOTL.MA.ZS", "unemploy")
FEMALE_ENROLMENT_VS_UNEMPLOYMENT = _pair_correlation(
    "SE.SEC.NENR.FE", "school_enroll", "SL.UEM.TOTL.FE.ZS", "unemploy")

# The nine indicators correlated by default, in output order.
MATRIX_CODES = ("SP.DYN.TO65.MA.ZS", "SP.DYN.TO65.FE.ZS", "SH.XPD.CHEX.PC.CD",
                "SE.SEC.NENR.MA", "SE.SEC.NENR.FE", "SL.UEM.TOTL.MA.ZS",
                "SL.UEM.TOTL.FE.ZS", "SP.DYN.SMAM.FE", "SP.DYN.IMRT.IN")

INDICATOR_CORRELATION_MATRIX = DISTINCT + f""", codes(code, i) AS (
  VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(MATRIX_CODES))}
), s AS (
  SELECT indicator_code AS code, country_name, year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM d WHERE indicator_code IN (SELECT code FROM codes) AND year > 2000
), p AS (
  SELECT a.code AS code_a, b.code AS code_b, a.v AS x, b.v AS y
  FROM s a JOIN s b ON a.country_name IS NOT DISTINCT FROM b.country_name AND a.year = b.year
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
), r AS (
  SELECT code_a, code_b, COUNT(*) AS pairs,
         CASE WHEN COUNT(*) >= 2 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y)
              THEN GREATEST(-1.0, LEAST(1.0, CORR(y, x))) END AS correlation
  FROM p GROUP BY code_a, code_b
)
SELECT ca.code AS code_a, cb.code AS code_b, COALESCE(r.pairs, 0) AS pairs,
       CAST(r.correlation AS DOUBLE) AS correlation
FROM codes ca CROSS JOIN codes cb
LEFT JOIN r ON r.code_a = ca.code AND r.code_b = cb.code
ORDER BY ca.i, cb.i
"""

INDICATOR_COUNTRY_YEAR_WIDE = DISTINCT + f""", a AS ({_series('SP.DYN.TO65.MA.ZS', 'survival_male_65')}),
b AS ({_series('SP.DYN.TO65.FE.ZS', 'survival_female_65')}),
c AS ({_series('SH.XPD.CHEX.PC.CD', 'health_exp')})
SELECT a.country_name, a.year, survival_male_65, survival_female_65, health_exp
FROM a JOIN b ON a.country_name IS NOT DISTINCT FROM b.country_name AND a.year = b.year
JOIN c ON a.country_name IS NOT DISTINCT FROM c.country_name AND a.year = c.year
"""


def _yearly(code: str, name: str, threshold: bool) -> str:
    cond = " AND value > 15 AND NOT isnan(value)" if threshold else ""
    return DISTINCT + f"""
SELECT CAST(ROUND({_exact('value', '28,8')} + 2, 1) AS DOUBLE) AS {name},
       country_code, country_name, year
FROM d WHERE indicator_code = '{code}' AND year = 2013{cond}
ORDER BY CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST, country_code, country_name
"""


FIRST_PREGNANCY_AGE = _yearly("SP.DYN.SMAM.FE", "First_Pregnancy", True)
FIRST_MARRIAGE_AGE = _yearly("SP.DYN.SMAM.FE", "first_marriage", True)
INFANT_MORTALITY = _yearly("SP.DYN.IMRT.IN", "infant_mortality", False)

INFANT_MORTALITY_SUMMARY = "WITH im AS (" + INFANT_MORTALITY.replace(
    "ORDER BY CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST, country_code, country_name", ""
) + ")\n" + _summary("(SELECT infant_mortality, CAST(year AS DOUBLE) AS year FROM im)",
                     ["infant_mortality", "year"])

MARRIAGE_VS_MORTALITY = f"""
WITH l AS ({FIRST_MARRIAGE_AGE}), r AS ({INFANT_MORTALITY})
SELECT l.first_marriage, l.country_code AS country_code_x, l.country_name, l.year,
       r.infant_mortality, r.country_code AS country_code_y
FROM l JOIN r ON l.country_name IS NOT DISTINCT FROM r.country_name AND l.year = r.year
"""

COUNTRY_INDICATOR_SLICE = DISTINCT + """
SELECT country_name, indicator_name, value, year FROM d
WHERE indicator_code IS NOT NULL AND country_code = 'BVM'
"""

INDICATOR_QUARTILES_BY_CODE = DISTINCT + """, v AS (
  SELECT indicator_code, CASE WHEN isnan(value) THEN NULL ELSE value END AS x
  FROM d WHERE year = 2013 AND indicator_code IS NOT NULL)
SELECT indicator_code, COUNT(x) AS value_count, AVG(x) AS mean, STDDEV_SAMP(x) AS std,
       MIN(x) AS min, QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS q50,
       QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max
FROM v GROUP BY indicator_code
"""

REPEATED_INDICATOR_ROWS = """
SELECT country_name, country_code, indicator_name, indicator_code, value, year, COUNT(*) AS copies
FROM health_indicators
GROUP BY country_name, country_code, indicator_name, indicator_code, value, year
HAVING COUNT(*) > 1
"""

INDICATORS_MISSING_CODE = DISTINCT + """
SELECT country_name, country_code, indicator_name, value, year FROM d WHERE indicator_code IS NULL
"""
