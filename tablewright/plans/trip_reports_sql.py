"""Reference SQL for trips of every kind and the reports on them, for DuckDB over ``trip_entities``."""

from tablewright.plans.trips_sql import ENTITY_COLUMNS, _int, _num, _ts

_INTEGERS = ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "trip_type")
_TEXT = ("kind", "store_and_fwd_flag")
_COLUMNS = ("VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
            "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
            "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "ehail_fee", "trip_type")


def _typed(column: str, prefix: str) -> str:
    if column.endswith("datetime"):
        return f"{_ts(f'{prefix}_{column}')} AS {column}"
    return column if column in _TEXT else f"{_int(column) if column in _INTEGERS else _num(column)} AS {column}"


def _kind(kind: str, prefix: str) -> str:
    """Cleaned and typed trips of one kind. A property is a column with a value in some row of the kind."""
    rows = f"(SELECT * FROM trip_entities WHERE kind = '{kind}')"
    complete = " AND ".join(f"({c} IS NOT NULL OR (SELECT COUNT({c}) FROM {rows}) = 0)" for c in ENTITY_COLUMNS)
    key = f"fare_amount, DOLocationID, PULocationID, {prefix}_pickup_datetime"
    return f"""SELECT kind, {", ".join(_typed(c, prefix) for c in _COLUMNS)}
    FROM (SELECT *, COUNT(*) OVER (PARTITION BY {key}) AS key_count FROM {rows} WHERE {complete}) WHERE key_count = 1"""


CLEAN_ALL_TRIP_KINDS = _kind("YellowTripdata2019", "tpep") + "\nUNION ALL\n" + _kind("GreenTripdata2019", "lpep")

ZONE_TAXI_BALANCE = f"""
WITH trips AS ({CLEAN_ALL_TRIP_KINDS}), halves AS (
  SELECT PULocationID AS zone, date_trunc('hour', pickup_datetime) AS hour, 1 AS departure, 0 AS arrival FROM trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', dropoff_datetime), 0, 1 FROM trips
), hourly AS (
  SELECT zone, hour, CAST(SUM(departure) AS BIGINT) AS departures, CAST(SUM(arrival) AS BIGINT) AS arrivals
  FROM halves WHERE zone IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(SUM(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour) AS BIGINT) AS balance FROM hourly
"""
