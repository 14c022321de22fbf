"""Reports over the loaded indicator warehouse: correlations and what they rest on, averages per group of
countries, the documented fact table, the whole load-and-analyse job, and merging revised extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import year_to_date
from tablewright.operators.profiling import quartile_summary
from tablewright.plans import indicators as ind
from tablewright.plans.warehouse import FACT_SCHEMA, FACT_SPEC, load_table
from tablewright.sources.files import committed, read_files, read_table, write_files

#: Pairs of indicators whose correlation the analysis reports.
ANALYSED_PAIRS = (
    (ind.SURVIVAL_TO_65_MALE, ind.HEALTH_SPEND_PER_PERSON),
    (ind.SURVIVAL_TO_65_FEMALE, ind.HEALTH_SPEND_PER_PERSON),
    (ind.SCHOOL_ENROLMENT_MALE, ind.UNEMPLOYMENT_MALE),
    (ind.SCHOOL_ENROLMENT_FEMALE, ind.UNEMPLOYMENT_FEMALE),
)
PAIR = ["left_code", "right_code"]
_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
_LOWS, _HIGHS = ["x_low", "y_low"], ["x_high", "y_high"]


def _analysed(facts: DataFrame, codes: Sequence[str], after_year: int) -> DataFrame:
    return facts.where(F.col("indicator_code").isin(*codes) & (F.col("year") > after_year)
                       & F.col("value").isNotNull() & ~F.isnan("value"))


def _pair_list(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "left_code string, right_code string")


def joined_sums(facts: DataFrame, pairs: Sequence[tuple[str, str]] = ANALYSED_PAIRS, after_year: int = 2000) -> DataFrame:
    """Per pair of codes and country, the sums that a correlation needs over all joined rows.

    A left and a right row join on country and year, in every combination. The sums of the combinations
    follow from those of either side, so they are never built. Values are taken from their country's mean, so
    that large values which hardly vary keep their digits. ``x_off`` and ``y_off`` are the distances of these means
    from a middle value of all countries, which no single country can move far.
    """
    rows = _analysed(facts, sorted({c for pair in pairs for c in pair}), after_year)
    centres = rows.groupBy("indicator_code").agg(F.percentile_approx("value", 0.5).alias("centre"))
    own = F.avg("value").over(Window.partitionBy("indicator_code", "country_name"))
    v = F.col("value") - F.col("own")
    yearly = (rows.withColumn("own", own).join(centres, "indicator_code").groupBy("indicator_code", "country_name", "year")
              .agg(F.count("*").alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("ss"), F.min("value").alias("low"), F.max("value").alias("high"),
                   F.max(F.col("own") - F.col("centre")).alias("off")))
    wanted = F.broadcast(_pair_list(facts.sparkSession, pairs))
    left = yearly.join(wanted, F.col("indicator_code") == F.col("left_code")).alias("l")
    right = yearly.join(wanted, F.col("indicator_code") == F.col("right_code")).alias("r")
    both = left.join(right, reduce(lambda a, b: a & b, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in [*PAIR, "country_name", "year"]]))
    ln, rn = F.col("l.n"), F.col("r.n")
    sums = [ln * rn, F.col("l.s") * rn, F.col("r.s") * ln, F.col("l.ss") * rn, F.col("r.ss") * ln, F.col("l.s") * F.col("r.s")]
    return both.groupBy(*[F.col(f"l.{c}").alias(c) for c in [*PAIR, "country_name"]]).agg(
        *[F.sum(value).alias(name) for name, value in zip(_SUMS, sums, strict=True)],
        F.min("l.low").alias("x_low"), F.min("r.low").alias("y_low"), F.max("l.high").alias("x_high"), F.max("r.high").alias("y_high"),
        F.max("l.off").alias("x_off"), F.max("r.off").alias("y_off"))


def _pooled(sums: DataFrame) -> DataFrame:
    """:func:`joined_sums` with all values taken from the middle of all countries, so that countries add up."""
    n, x, y, xx, yy, xy, dx, dy = (F.col(c) for c in [*_SUMS, "x_off", "y_off"])
    return sums.withColumns({"x": x + n * dx, "y": y + n * dy, "xx": xx + 2 * dx * x + n * dx * dx, "yy": yy + 2 * dy * y + n * dy * dy,
                             "xy": xy + dx * y + dy * x + n * dx * dy})


def _correlation(prefix: str = "") -> Column:
    """Pearson correlation from joined sums; NULL under two rows or where a side has one value only."""
    n, x, y, xx, yy, xy = (F.col(prefix + c) for c in _SUMS)
    varied = (F.col(prefix + "x_low") < F.col(prefix + "x_high")) & (F.col(prefix + "y_low") < F.col(prefix + "y_high"))
    spread = F.sqrt(xx - F.try_divide(x * x, n)) * F.sqrt(yy - F.try_divide(y * y, n))
    return F.when((n > 1) & varied, F.try_divide(xy - F.try_divide(x * y, n), spread))


def pair_correlations(facts: DataFrame, pairs: Sequence[tuple[str, str]] = ANALYSED_PAIRS, after_year: int = 2000) -> DataFrame:
    """``left_code``, ``right_code``, ``pairs`` and ``correlation`` for every one of ``pairs``."""
    total = _pooled(joined_sums(facts, pairs, after_year)).groupBy(*PAIR).agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.min(c).alias(c) for c in _LOWS], *[F.max(c).alias(c) for c in _HIGHS])
    return _pair_list(facts.sparkSession, pairs).join(total, PAIR, "left").select(
        *PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("pairs"), _correlation().alias("correlation"))


def influence_by_country(facts: DataFrame, pairs: Sequence[tuple[str, str]] = ANALYSED_PAIRS, after_year: int = 2000) -> DataFrame:
    """Each pair's correlation inside every country, and over all other countries together.

    The others' sums add the countries before and after a country, one row each, so nothing is lost by
    subtracting large sums from one another.
    """
    order = Window.partitionBy(*PAIR).rowsBetween(Window.unboundedPreceding, -1)
    before, after = order.orderBy("country_name"), order.orderBy(F.desc("country_name"))
    add = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
    others = ([add(c).alias(f"other_{c}") for c in _SUMS]
              + [F.least(F.min(c).over(before), F.min(c).over(after)).alias(f"other_{c}") for c in _LOWS]
              + [F.greatest(F.max(c).over(before), F.max(c).over(after)).alias(f"other_{c}") for c in _HIGHS])
    within = joined_sums(facts, pairs, after_year).withColumn("correlation_within", _correlation())
    return _pooled(within).select("*", *others).select(
        *PAIR, "country_name", F.col("n").alias("pairs"), "correlation_within", _correlation("other_").alias("correlation_without"))


def _lookup(rows: DataFrame, key: Sequence[str], **columns: str) -> DataFrame:
    """One row per key of a lookup table whose records may be repeated."""
    found = F.max(F.struct(*[F.col(source).alias(name) for name, source in columns.items()])).alias("_found")
    return rows.groupBy(*key).agg(found).select(*key, "_found.*")


def group_averages(facts: DataFrame, countries: DataFrame, codes: Sequence[str] = ind.CORRELATED_CODES, after_year: int = 2000) -> DataFrame:
    """Countries and mean value per indicator and year, for each region, each income group and the world.

    Countries without a group are together under a NULL name. Rows are summed per country before they
    meet the groups.
    """
    own = (_analysed(facts, codes, after_year).groupBy("country_code", "indicator_code", "year")
           .agg(F.sum("value").alias("total"), F.count("*").alias("n")))
    placed = own.join(_lookup(countries, ["country_code"], region="region", income="income_group"), "country_code", "left")
    level = lambda name, value: F.struct(F.lit(name).alias("level"), value.alias("group_name"))
    levels = F.array(level("region", F.col("region")), level("income_group", F.col("income")), level("world", F.lit("world")))
    return (placed.select("country_code", "indicator_code", "year", "total", "n", F.inline(levels))
            .groupBy("level", "group_name", "indicator_code", F.col("year").cast("int").alias("year"))
            .agg(F.count("country_code").alias("countries"), (F.sum("total") / F.sum("n")).alias("average")))


def documented_facts(facts: DataFrame, countries: DataFrame, series: DataFrame, notes: DataFrame, times: DataFrame) -> DataFrame:
    """Every fact row with its country's region and income group, its series' topic and unit, and source notes."""
    wide = (facts.withColumn("_year", F.concat(F.lit("YR"), F.col("year").cast("string")))
            .join(_lookup(countries, ["country_code"], region="region", income_group="income_group"), "country_code", "left")
            .join(_lookup(series.withColumnRenamed("series_code", "indicator_code"), ["indicator_code"], topic="topic", unit_of_measure="unit_of_measure"), "indicator_code", "left")
            .join(_lookup(notes.withColumnRenamed("series_code", "indicator_code"), ["country_code", "indicator_code"], country_note="description"), ["country_code", "indicator_code"], "left")
            .join(_lookup(times.select(F.col("series_code").alias("indicator_code"), F.col("year").alias("_year"), "description"), ["indicator_code", "_year"], year_note="description"), ["indicator_code", "_year"], "left"))
    return wide.select("country_name", "country_code", "region", "income_group", "indicator_name", "indicator_code",
                       "topic", "unit_of_measure", F.col("year").cast("int").alias("year"), "value", "country_note", "year_note")


def load_and_analyse(spark: SparkSession, extract: str, location: str, table: str, answers: str) -> DataFrame:
    """Load the fact extract as the catalog table ``table``, then answer the analysis from it by name.

    Every answer is written below ``answers`` in a folder of its own; the correlations are returned too.
    """
    load_table(spark, extract, FACT_SPEC, location, table=table)
    facts = spark.table(table).drop("dateYear")
    oldest = ind.oldest(facts)
    mortality = ind.infant_mortality_rates(facts)
    results = {
        "average_age_by_country": ind.average_age(facts),
        "oldest_countries": oldest,
        "oldest_countries_summary": quartile_summary(oldest.select("Avg_AGE"), ["Avg_AGE"]),
        "youngest_countries": ind.youngest(facts),
        "first_pregnancy_age": ind.first_pregnancy(facts),
        "infant_mortality": mortality,
        "infant_mortality_summary": quartile_summary(mortality.select("infant_mortality", F.col("year").cast("double")), ["infant_mortality", "year"]),
        "marriage_vs_mortality": ind.marriage_beside_mortality(facts),
        "correlations": pair_correlations(facts),
    }
    for name, result in results.items():
        write_files(result, f"{answers}/{name}")
    return read_files(spark, f"{answers}/correlations")


REVISION_KEY = ("country_code", "indicator_code", "year")


def read_revised(spark: SparkSession, location: str, years: Sequence[str] | None = None) -> DataFrame:
    """The fact table after all merges: for each year, the folder of the last committed revision that has it."""
    latest: dict[str, str] = {}
    for revision in committed(spark, f"{location}/revision=*"):
        root = spark._jvm.org.apache.hadoop.fs.Path(f"{revision}/dateYear=*")
        for status in root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root):
            latest[status.getPath().getName()] = status.getPath().toString()
    schema = f"{FACT_SCHEMA}, revision STRING, dateYear DATE"
    folders = [path for name, path in latest.items() if years is None or name in years]
    if not folders:
        return spark.createDataFrame([], schema).drop("revision")
    return spark.read.schema(schema).option("basePath", location).parquet(*folders).drop("revision")


def merge_revision(extract: DataFrame, location: str) -> None:
    """Let the rows of a later extract replace the table's rows of the same country, indicator and year.

    Only the years in the extract are written, as a new revision beside the earlier ones, and readers take
    it up once it has committed. A merge that stopped changes nothing, and merging an extract again gives
    the same rows. The first merge creates the table.
    """
    spark = extract.sparkSession
    new = extract.where(F.col("indicator_code").isNotNull()).withColumn("year", F.col("year").cast("int")).distinct().withColumn("dateYear", year_to_date("year"))
    years = [f"dateYear={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in new.select("dateYear").distinct().collect()]
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in REVISION_KEY])
    kept = read_revised(spark, location, years).alias("old").join(new.alias("new"), same, "left_anti")
    rest = [c for c in new.columns if c not in ("dateYear", "indicator_code")]
    rows = kept.unionByName(new).repartitionByRange("dateYear", "indicator_code", *rest).sortWithinPartitions("dateYear", "indicator_code")
    earlier = committed(spark, f"{location}/revision=*")
    number = int(earlier[-1].rsplit("=", 1)[1]) + 1 if earlier else 0
    rows.write.mode("overwrite").partitionBy("dateYear").parquet(f"{location}/revision={number:08d}")


# ---------------------------------------------------------------- queries over a table folder


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return ind.read_indicators(spark, folder).where(F.col("indicator_code").isNotNull()).distinct()


def correlation_influence_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How far each analysed correlation depends on one country."""
    return influence_by_country(_facts(spark, folder))


def indicators_by_region_and_income(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly averages of the analysed indicators per region, income group and world."""
    return group_averages(_facts(spark, folder), read_table(spark, folder, "country_summary"))
