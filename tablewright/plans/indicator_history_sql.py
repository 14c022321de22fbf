"""Reference SQL for the indicator history, written for DuckDB over the ``health_indicators`` table."""

INDICATOR_GAP_FILL = """
WITH reports AS (
  SELECT country_name, indicator_code, year, AVG(value) AS value
  FROM (SELECT DISTINCT * FROM health_indicators)
  WHERE indicator_code IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL
), grid AS (
  SELECT country_name, indicator_code, y.year
  FROM (SELECT country_name, indicator_code, MIN(year) AS first, MAX(year) AS last FROM reports GROUP BY ALL)
  JOIN (SELECT DISTINCT year FROM health_indicators) y ON y.year BETWEEN first AND last
), beside AS (
  SELECT g.*, b.year AS y0, b.value AS v0, a.year AS y1, a.value AS v1
  FROM grid g
  ASOF JOIN reports b ON g.country_name = b.country_name AND g.indicator_code = b.indicator_code AND g.year >= b.year
  ASOF JOIN reports a ON g.country_name = a.country_name AND g.indicator_code = a.indicator_code AND g.year <= a.year
)
SELECT country_name, indicator_code, CAST(year AS INTEGER) AS year,
       CASE WHEN y0 = y1 THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS value, y0 = y1 AS reported
FROM beside
"""
