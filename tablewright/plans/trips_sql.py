"""Reference SQL for the trip queries, written for DuckDB over the raw tables.

Each constant states, as one plain SQL query over the table ``trip_entities``,
what the Spark job of the same name in :mod:`tablewright.plans.trips`
returns. The tests run both and compare. The SQL materialises nothing and
uses window counts and self-joins freely: it is a statement of the result,
not a plan meant for large data.
"""

from __future__ import annotations

# The 18 properties of yellow trips, in publication order.
YELLOW_PROPERTIES = (
    "tolls_amount", "store_and_fwd_flag", "kind", "RatecodeID", "mta_tax",
    "tpep_dropoff_datetime", "passenger_count", "fare_amount", "PULocationID",
    "total_amount", "payment_type", "extra", "tip_amount", "improvement_surcharge",
    "tpep_pickup_datetime", "DOLocationID", "trip_distance", "VendorID",
)
# All entity columns other than the id, in table order.
ENTITY_COLUMNS = (
    "kind", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "ehail_fee", "trip_type",
)
TYPED_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "kind",
)
INTEGER_COLUMNS = ("VendorID", "RatecodeID", "passenger_count", "PULocationID",
                   "DOLocationID", "payment_type")
DOUBLE_COLUMNS = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                  "tolls_amount", "improvement_surcharge", "total_amount")
KEY = "fare_amount, DOLocationID, PULocationID, tpep_pickup_datetime"


def _num(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) END")


_PROPS = ", ".join(YELLOW_PROPERTIES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in YELLOW_PROPERTIES)

CLEANING_CTE = f"""
WITH raw AS (
  SELECT * FROM trip_entities WHERE kind = 'YellowTripdata2019'
), complete AS (
  SELECT * FROM raw WHERE {_COMPLETE}
), keyed AS (
  SELECT *, COUNT(*) OVER (PARTITION BY {KEY}) AS key_count FROM complete
), cleaned AS (
  SELECT {_PROPS} FROM keyed WHERE key_count = 1
), typed AS (
  SELECT {", ".join(
      _int(c) + f" AS {c}" if c in INTEGER_COLUMNS else
      _num(c) + f" AS {c}" if c in DOUBLE_COLUMNS else
      _ts(c) + f" AS {c}" if c.endswith("datetime") else c
      for c in TYPED_COLUMNS)}
  FROM cleaned
)
"""

CLEAN_TRIP_ENTITIES = CLEANING_CTE + "SELECT * FROM cleaned"

TRIP_NULL_FRACTION = "WITH raw AS (SELECT * FROM trip_entities WHERE kind = 'YellowTripdata2019')\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS DOUBLE) / COUNT(*) "
        f"AS null_fraction FROM raw HAVING COUNT({c}) > 0" for c in ENTITY_COLUMNS)
) + "\nORDER BY column_name"

TRIP_PRESENT_COUNTS = CLEANING_CTE + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{c}' AS column_name, COUNT({c}) AS present FROM {src}"
    for stage, src in (("raw", "raw"), ("after_null_drop", "complete"), ("after_key_drop", "cleaned"))
    for c in YELLOW_PROPERTIES)

TRIP_CLEANING_STAGE_COUNTS = CLEANING_CTE + """
SELECT 'raw' AS stage, COUNT(*) AS row_count FROM raw
UNION ALL SELECT 'after_null_drop', COUNT(*) FROM complete
UNION ALL SELECT 'after_key_drop', COUNT(*) FROM cleaned
"""

TRIP_REJECTS = CLEANING_CTE + f"""
SELECT entity_id, 'missing_value' AS reason, CAST(NULL AS BIGINT) AS key_count
FROM raw WHERE NOT ({_COMPLETE})
UNION ALL
SELECT entity_id, 'repeated_key', key_count FROM keyed WHERE key_count > 1
"""

REPEATED_TRIP_KEY_OCCURRENCES = f"""
SELECT entity_id, {KEY}, CAST(occurrence AS INTEGER) AS occurrence FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {KEY} ORDER BY entity_id) AS occurrence
  FROM trip_entities WHERE kind = 'YellowTripdata2019'
) WHERE occurrence >= 2
ORDER BY entity_id
"""

TRIP_ENTITIES_BY_KIND = f"""
SELECT kind, COUNT(*) AS entities,
       CAST({" + ".join(f"CAST(COUNT({c}) > 0 AS INTEGER)" for c in ENTITY_COLUMNS)} AS INTEGER)
         AS properties
FROM trip_entities GROUP BY kind
"""

TRIP_TYPED = CLEANING_CTE + "SELECT * FROM typed"

TRIP_DESCRIBE = CLEANING_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({_num(c)}) AS mean, "
    f"STDDEV_SAMP({_num(c)}) AS stddev, MIN({c}) AS min, MAX({c}) AS max FROM cleaned"
    for c in YELLOW_PROPERTIES)

TRIP_NUMERIC_DESCRIBE = CLEANING_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, "
    f"STDDEV_SAMP({c}) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM typed"
    for c in TYPED_COLUMNS if c in INTEGER_COLUMNS or c in DOUBLE_COLUMNS)

TRIP_MEAN_DISTANCE = CLEANING_CTE + f"SELECT AVG({_num('trip_distance')}) AS avg_trip_distance FROM cleaned"

TRIPS_BY_PASSENGER_COUNT = CLEANING_CTE + """
SELECT passenger_count, COUNT(*) AS trips FROM cleaned
GROUP BY passenger_count ORDER BY passenger_count DESC
"""

MEAN_DISTANCE_BY_PASSENGER_COUNT = CLEANING_CTE + f"""
SELECT passenger_count, AVG({_num('trip_distance')}) AS avg_trip_distance
FROM cleaned GROUP BY passenger_count
"""

TRIP_CLEAN_AND_SUMMARISE = CLEANING_CTE + f"""
SELECT passenger_count, COUNT(*) AS trips, AVG({_num('trip_distance')}) AS avg_trip_distance
FROM cleaned GROUP BY passenger_count ORDER BY passenger_count DESC
"""

TRIPS_BY_PICKUP_ZONE = CLEANING_CTE + f"""
SELECT PULocationID, COUNT(*) AS trips, AVG({_num('trip_distance')}) AS avg_trip_distance,
       SUM({_num('fare_amount')}) AS total_fare
FROM cleaned GROUP BY PULocationID
"""

TRIPS_BY_PICKUP_DATE = CLEANING_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       AVG(trip_distance) AS avg_trip_distance
FROM typed GROUP BY 1
"""

FARE_TOTALS_BY_PAYMENT_TYPE = CLEANING_CTE + f"""
SELECT payment_type, COUNT(*) AS trips, SUM({_num('fare_amount')}) AS total_fare,
       SUM({_num('total_amount')}) AS total_amount_sum
FROM cleaned GROUP BY payment_type
"""

TRIP_DISTANCE_QUARTILES = CLEANING_CTE + """
, d AS (SELECT trip_distance AS x FROM typed WHERE trip_distance IS NOT NULL)
SELECT 'count' AS statistic, CAST(COUNT(x) AS DOUBLE) AS trip_distance FROM d
UNION ALL SELECT 'mean', AVG(x) FROM d
UNION ALL SELECT 'std', STDDEV_SAMP(x) FROM d
UNION ALL SELECT 'min', MIN(x) FROM d
UNION ALL SELECT '25%', QUANTILE_CONT(x, 0.25) FROM d
UNION ALL SELECT '50%', QUANTILE_CONT(x, 0.5) FROM d
UNION ALL SELECT '75%', QUANTILE_CONT(x, 0.75) FROM d
UNION ALL SELECT 'max', MAX(x) FROM d
"""

TRIP_COUNTS_STREAM = """
SELECT passenger_count, COUNT(*) AS trips FROM trip_entities
WHERE kind = 'YellowTripdata2019' GROUP BY passenger_count
"""
