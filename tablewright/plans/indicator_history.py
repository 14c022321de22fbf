"""The indicator facts over time: what a new extract changes, years without a report, and what goes with what.

All of these take the facts as loaded: without repeated rows and without rows that lack an indicator code.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans import indicators as ind
from tablewright.sources.tables import ScratchTables

ENTRY_KEY = ("country_code", "indicator_code", "year")
MORTALITY_FACTORS = (ind.HEALTH_SPEND_PER_PERSON, ind.SCHOOL_ENROLMENT_FEMALE, ind.UNEMPLOYMENT_FEMALE)


def loaded_facts(rows: DataFrame) -> DataFrame:
    """The rows that a load keeps, with the year as a whole number."""
    return rows.where(F.col("indicator_code").isNotNull()).withColumn("year", F.col("year").cast("int")).distinct()


def _present(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("value").isNotNull() & ~F.isnan("value"))


def extract_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Entries that were added, withdrawn or revised between two full extracts.

    An entry is revised when both extracts have it with different rows, names included. ``earlier_value`` and
    ``later_value`` are NULL where the extract has no row of the entry, or several. NULL equals NULL and NaN
    equals NaN. Both extracts are summed up row by row before entries are compared, in one pass and without a join.
    """
    sides = {"earlier": loaded_facts(earlier), "later": loaded_facts(later)}
    both = reduce(DataFrame.unionByName, [df.withColumns({s: F.lit(s == side).cast("int") for s in sides}) for side, df in sides.items()])
    columns = [c for c in both.columns if c not in sides]
    rows = both.groupBy(*columns).agg(*[F.max(s).alias(s) for s in sides])
    entries = rows.groupBy(*ENTRY_KEY).agg(
        *[F.sum(s).alias(s) for s in sides], F.max((F.col("earlier") != F.col("later")).cast("int")).alias("differs"),
        *[F.max(F.when(F.col(s) == 1, F.col("value"))).alias(f"{s}_value") for s in sides])
    change = F.when(F.col("earlier") == 0, "added").when(F.col("later") == 0, "withdrawn").otherwise("revised")
    return entries.where("differs = 1").select(
        *ENTRY_KEY, change.alias("change"), *[F.when(F.col(s) == 1, F.col(f"{s}_value")).alias(f"{s}_value") for s in sides])


def fill_gaps(facts: DataFrame) -> DataFrame:
    """Every country's series of every indicator, with the years between two reports filled on a straight line.

    Only years that occur somewhere in ``facts`` count; nothing is filled before the first or after the last
    report. Several values of one year become their mean. ``reported`` tells reports from filled years.
    The distinct years, one number for each calendar year, pass through the driver.
    """
    years = F.array(*[F.lit(r[0]) for r in facts.select(F.col("year").cast("int")).distinct().orderBy("year").collect()]).cast("array<int>")
    series = ["country_name", "indicator_code"]
    reports = _present(loaded_facts(facts)).groupBy(*series, "year").agg(F.avg("value").alias("value"))
    following = Window.partitionBy(*series).orderBy("year")
    steps = reports.withColumns({f"next_{c}": F.lead(c).over(following) for c in ("year", "value")})
    between = F.filter(years, lambda y: (y > F.col("year")) & (y < F.col("next_year")))
    steps = steps.withColumn("at", F.explode(F.concat(F.array("year"), F.coalesce(between, F.array().cast("array<int>")))))
    share = (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    reported = F.col("at") == F.col("year")
    value = F.when(reported, F.col("value")).otherwise(F.col("value") * (1 - share) + F.col("next_value") * share)
    return steps.select(*series, F.col("at").alias("year"), value.alias("value"), reported.alias("reported"))


def _coefficients(rows: DataFrame, outcome: str, factors: list[str]) -> tuple[int, list[float | None]]:
    """Least-squares coefficients of ``factors``, all None without a unique solution. Only sums leave the tasks."""
    names = [*factors, outcome]
    pairs = [(a, b) for k, a in enumerate(names) for b in names[k:]]
    n, *sums = rows.agg(F.count("*"), *[F.covar_pop(a, b) for a, b in pairs]).first()
    if not n:
        return 0, [None] * len(factors)
    moments = np.empty((len(names), len(names)))
    for (a, b), value in zip(pairs, sums, strict=True):
        moments[names.index(a), names.index(b)] = moments[names.index(b), names.index(a)] = value
    spread = np.sqrt(moments.diagonal())[:-1]
    if not (spread > 0).all():
        return n, [None] * len(factors)
    scaled = moments[:-1, :-1] / np.outer(spread, spread)
    if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) < len(factors):
        return n, [None] * len(factors)
    return n, (np.linalg.solve(scaled, moments[:-1, -1] / spread) / spread).tolist()


def factor_effects(facts: DataFrame, outcome: str = ind.INFANT_MORTALITY, factors: tuple[str, ...] = MORTALITY_FACTORS, after_year: int = 2000) -> DataFrame:
    """How ``outcome`` changes with each factor while the others stay the same.

    Observations join the four indicators on country and year, in every combination of repeated entries.
    ``effect`` is the coefficient of a linear fit over all of them. ``effect_within`` first takes each
    variable from its country's mean, so differences between countries play no part.
    """
    spark = facts.sparkSession
    rows = _present(loaded_facts(facts)).where(F.col("year") > after_year)
    key, names = ["country_name", "year"], [f"x{k}" for k in range(len(factors))]
    part = lambda code, name: rows.where(F.col("indicator_code") == code).select(*key, F.col("value").alias(name))
    joined = reduce(lambda a, b: a.join(b, key), [part(c, n) for c, n in zip((outcome, *factors), ("y", *names), strict=True)])
    scratch = ScratchTables(spark)
    joined = scratch.write(joined, "observations")
    means = joined.groupBy("country_name").agg(*[F.avg(c).alias(f"mean_{c}") for c in ("y", *names)])
    within = joined.join(means, "country_name").select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in ("y", *names)])
    n, effects = _coefficients(joined, "y", names)
    _, inside = _coefficients(within, "y", names)
    scratch.drop(joined)
    return spark.createDataFrame(
        [(code, n, a, b) for code, a, b in zip(factors, effects, inside, strict=True)],
        "factor_code string, observations long, effect double, effect_within double")


# ---------------------------------------------------------------- queries over a table folder


def indicator_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator series with the years between reports filled."""
    return fill_gaps(ind.read_indicators(spark, folder))


def infant_mortality_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How infant mortality goes with spending, schooling and unemployment."""
    return factor_effects(ind.read_indicators(spark, folder))
