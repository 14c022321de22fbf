"""Yearly country indicators: age structure, rankings, correlations and summaries.

The indicator table is long: one row per country, indicator code and year.
Every analysis first keeps one copy of rows identical in every column (the
warehouse load does the same), then filters. Filters on year and code are
written before the de-duplication: they are row-wise, so the result is the
same, and Spark then pushes them into the Parquet scan and shuffles only the
selected rows.

Estimated average age uses the five-year age-band codes ``SP.POP.<band>.<sex>.5Y``,
whose value is the percent of that sex in the band: characters 8-9 of the
code are the band's first age, and the band midpoint (start + 2.5) weighted
by the share, summed and divided by 100, estimates the mean age. The open top
band counts as 82.5 and a missing band simply lowers the estimate. Sums are
exact decimals so the rounding to two places does not depend on the order in
which floating point values are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import exact_round
from tablewright.operators.aggregates import weighted_sum
from tablewright.operators.correlation import join_correlation, labelled_correlation_matrix
from tablewright.operators.profiling import approx_quantiles, grouped_quartiles, quartile_summary
from tablewright.operators.ranking import bottom_k, top_k
from tablewright.operators.relational import merge_join
from tablewright.sources.files import read_table

INDICATOR_TABLE = "health_indicators"
SERIES_KEY = ("country_name", "year")

# Indicator codes used by the analyses.
SURVIVAL_TO_65_MALE = "SP.DYN.TO65.MA.ZS"
SURVIVAL_TO_65_FEMALE = "SP.DYN.TO65.FE.ZS"
HEALTH_SPEND_PER_PERSON = "SH.XPD.CHEX.PC.CD"
SCHOOL_ENROLMENT_MALE = "SE.SEC.NENR.MA"
SCHOOL_ENROLMENT_FEMALE = "SE.SEC.NENR.FE"
UNEMPLOYMENT_MALE = "SL.UEM.TOTL.MA.ZS"
UNEMPLOYMENT_FEMALE = "SL.UEM.TOTL.FE.ZS"
FIRST_MARRIAGE_AGE_FEMALE = "SP.DYN.SMAM.FE"
INFANT_MORTALITY = "SP.DYN.IMRT.IN"

# The nine indicators correlated with one another by default.
CORRELATED_CODES = (
    SURVIVAL_TO_65_MALE, SURVIVAL_TO_65_FEMALE, HEALTH_SPEND_PER_PERSON,
    SCHOOL_ENROLMENT_MALE, SCHOOL_ENROLMENT_FEMALE, UNEMPLOYMENT_MALE,
    UNEMPLOYMENT_FEMALE, FIRST_MARRIAGE_AGE_FEMALE, INFANT_MORTALITY,
)

BAND_MIDPOINT_OFFSET = Decimal("2.5")


def read_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The long indicator table of a table folder."""
    return read_table(spark, folder, INDICATOR_TABLE)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def band_code_pattern(sex: str) -> str:
    """LIKE pattern of the five-year age-band codes of one sex."""
    return f"SP.POP.%.{sex}.5Y"


def band_start(code: Column | str) -> Column:
    """First age of the band: characters 8-9 of the code as an integer, NULL if not two digits."""
    c = F.col(code) if isinstance(code, str) else code
    s = F.substring(c, 8, 2)
    return F.when(s.rlike("^[0-9]{2}$"), s.cast("int"))


def _avg_age(start: Column, value: Column) -> Column:
    """Σ (start + 2.5) * value / 100, exact in decimals, rounded to 2 places."""
    midpoint = start.cast("decimal(4,1)") + F.lit(BAND_MIDPOINT_OFFSET)
    return weighted_sum(midpoint, value, divisor=100, places=2)


def _age_bands(ind: DataFrame, sexes: Sequence[str], year: int | None) -> DataFrame:
    cond, sex = None, None
    for s in sexes:
        c = F.col("indicator_code").like(band_code_pattern(s))
        cond = c if cond is None else cond | c
        sex = F.when(c, F.lit(s)) if sex is None else sex.when(c, F.lit(s))
    rows = ind.where(cond)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    rows = rows.distinct()
    return (rows.withColumn("band_start", band_start("indicator_code"))
            .where(F.col("band_start").isNotNull())
            .withColumn("sex", sex))


def average_age(ind: DataFrame, year: int = 2019, sex: str = "MA") -> DataFrame:
    """Estimated average age per country for one year and sex, highest first."""
    bands = _age_bands(ind, [sex], year)
    return (bands.groupBy("country_code", "country_name")
            .agg(_avg_age(F.col("band_start"), F.col("value")).alias("Avg_AGE"))
            .orderBy(F.col("Avg_AGE").desc_nulls_last(), "country_code", "country_name")
            .select("Avg_AGE", "country_code", "country_name"))


def average_age_history(ind: DataFrame, sexes: Sequence[str] = ("MA", "FE")) -> DataFrame:
    """Estimated average age per country, year and sex over every year."""
    bands = _age_bands(ind, sexes, None)
    return (bands.groupBy("country_code", "country_name", "year", "sex")
            .agg(_avg_age(F.col("band_start"), F.col("value")).alias("Avg_AGE")))


def oldest(ind: DataFrame, k: int = 20, year: int = 2019, sex: str = "MA") -> DataFrame:
    """The k countries with the highest estimated average age."""
    return top_k(average_age(ind, year, sex), "Avg_AGE", k, ["country_code", "country_name"])


def youngest(ind: DataFrame, k: int = 20, year: int = 2019, sex: str = "MA") -> DataFrame:
    """The k countries with the lowest estimated average age (unknown ages first)."""
    return bottom_k(average_age(ind, year, sex), "Avg_AGE", k, ["country_code", "country_name"])


def series(ind: DataFrame, code: str, alias: str, after_year: int = 2000) -> DataFrame:
    """One indicator as ``(<alias>, country_name, year)`` for years after ``after_year``."""
    rows = ind.where((F.col("indicator_code") == code) & (F.col("year") > after_year)).distinct()
    return rows.select(F.col("value").alias(alias), "country_name", "year")


def series_correlation(ind: DataFrame, code_a: str, alias_a: str, code_b: str, alias_b: str,
                       after_year: int = 2000) -> DataFrame:
    """Correlation matrix of two indicators joined on country name and year."""
    a = series(ind, code_a, alias_a, after_year)
    b = series(ind, code_b, alias_b, after_year)
    return join_correlation(a, b, SERIES_KEY, alias_a, alias_b)


def correlation_matrix(ind: DataFrame, codes: Sequence[str] = CORRELATED_CODES,
                       after_year: int = 2000) -> DataFrame:
    """Pairwise correlations among ``codes`` over the country-years where both are reported."""
    rows = (ind.where(F.col("indicator_code").isin(list(codes)) & (F.col("year") > after_year))
            .distinct())
    return labelled_correlation_matrix(rows, SERIES_KEY, "indicator_code", "value", codes)


def wide_series(ind: DataFrame, columns: Sequence[tuple[str, str]], after_year: int = 2000) -> DataFrame:
    """One row per (country_name, year) having every code, one column per ``(code, alias)``.

    Repeated rows of a code for one key give one output row per combination,
    as joining the series does.
    """
    out = None
    for code, alias in columns:
        s = series(ind, code, alias, after_year)
        out = s if out is None else merge_join(out, s, SERIES_KEY)
    return out.select(*SERIES_KEY, *[alias for _, alias in columns])


def yearly_indicator(ind: DataFrame, code: str, name: str, year: int = 2013, offset: float = 2,
                     threshold: float | None = None) -> DataFrame:
    """Per country, ``value + offset`` rounded to one place for one code and year.

    With ``threshold`` only values above it are kept (NULL and NaN fail). Rows
    are ordered by the unrounded value, highest first, missing values last.
    """
    rows = ind.where((F.col("indicator_code") == code) & (F.col("year") == year))
    if threshold is not None:
        rows = rows.where(_present("value") & (F.col("value") > threshold))
    rows = rows.distinct()
    order_value = F.when(~F.isnan("value"), F.col("value"))
    return (rows.orderBy(order_value.desc_nulls_last(), "country_code", "country_name")
            .select(exact_round("value", 1, offset).alias(name),
                    "country_code", "country_name", "year"))


def first_pregnancy(ind: DataFrame, year: int = 2013, offset: float = 2,
                    threshold: float = 15) -> DataFrame:
    """Estimated age at first pregnancy: female age at first marriage plus ``offset``."""
    return yearly_indicator(ind, FIRST_MARRIAGE_AGE_FEMALE, "First_Pregnancy", year, offset, threshold)


def first_marriage(ind: DataFrame, year: int = 2013, offset: float = 2,
                   threshold: float = 15) -> DataFrame:
    """Female age at first marriage plus ``offset`` (0 gives the plain indicator)."""
    return yearly_indicator(ind, FIRST_MARRIAGE_AGE_FEMALE, "first_marriage", year, offset, threshold)


def infant_mortality_rates(ind: DataFrame, year: int = 2013, offset: float = 2) -> DataFrame:
    """Infant mortality plus ``offset`` (0 gives the plain indicator), highest first."""
    return yearly_indicator(ind, INFANT_MORTALITY, "infant_mortality", year, offset)


def marriage_beside_mortality(ind: DataFrame, year: int = 2013) -> DataFrame:
    """Age at first marriage beside infant mortality, joined on country name and year."""
    return merge_join(first_marriage(ind, year), infant_mortality_rates(ind, year), SERIES_KEY)


def country_slice(ind: DataFrame, country_code: str = "BVM") -> DataFrame:
    """All loaded values of one country with indicator names."""
    rows = (ind.where((F.col("country_code") == country_code) & F.col("indicator_code").isNotNull())
            .distinct())
    return rows.select("country_name", "indicator_name", "value", "year")


def quartiles_by_code(ind: DataFrame, year: int = 2013) -> DataFrame:
    """Per indicator code, summary statistics with exact quartiles for one year."""
    rows = ind.where((F.col("year") == year) & F.col("indicator_code").isNotNull()).distinct()
    return grouped_quartiles(rows, ["indicator_code"], "value")


def approx_quartiles_by_code(ind: DataFrame) -> DataFrame:
    """Per indicator code, approximate quartiles over every year, repeats counted."""
    rows = ind.where(F.col("indicator_code").isNotNull())
    return approx_quantiles(rows, "value", group=["indicator_code"], count_name="value_count")


def repeated_rows(ind: DataFrame) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    cols = ind.columns
    return (ind.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def missing_code_rows(ind: DataFrame) -> DataFrame:
    """Distinct rows without an indicator code (the fact load drops them)."""
    rows = ind.where(F.col("indicator_code").isNull()).distinct()
    return rows.select("country_name", "country_code", "indicator_name", "value", "year")


# ---------------------------------------------------------------- queries over a table folder


def average_age_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Male average age per country in 2019."""
    return average_age(read_indicators(spark, folder), 2019, "MA")


def female_average_age(spark: SparkSession, folder: str) -> DataFrame:
    """Female average age per country in 2019."""
    return average_age(read_indicators(spark, folder), 2019, "FE")


def average_age_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Average age per country, year and sex over the whole history."""
    return average_age_history(read_indicators(spark, folder))


def oldest_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 countries with the highest male average age in 2019."""
    return oldest(read_indicators(spark, folder))


def youngest_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 countries with the lowest male average age in 2019."""
    return youngest(read_indicators(spark, folder))


def oldest_countries_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with quartiles of the 20 oldest countries' average ages."""
    return quartile_summary(oldest(read_indicators(spark, folder)).select("Avg_AGE"), ["Avg_AGE"])


def indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    """Health spending per person as a series per country and year after 2000."""
    return series(read_indicators(spark, folder), HEALTH_SPEND_PER_PERSON, "health_exp")


def survival_male_vs_health_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of male survival to 65 with health spending per person."""
    return series_correlation(read_indicators(spark, folder), SURVIVAL_TO_65_MALE,
                              "survival_male_65", HEALTH_SPEND_PER_PERSON, "health_exp")


def survival_female_vs_health_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of female survival to 65 with health spending per person."""
    return series_correlation(read_indicators(spark, folder), SURVIVAL_TO_65_FEMALE,
                              "survival_female_65", HEALTH_SPEND_PER_PERSON, "health_exp")


def survival_female_vs_health_spend_pp(spark: SparkSession, folder: str) -> DataFrame:
    """The female survival correlation with the spending series named per person."""
    return series_correlation(read_indicators(spark, folder), SURVIVAL_TO_65_FEMALE,
                              "survival_female_65", HEALTH_SPEND_PER_PERSON, "health_exp_pp")


def male_enrolment_vs_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of male secondary enrolment with male unemployment."""
    return series_correlation(read_indicators(spark, folder), SCHOOL_ENROLMENT_MALE,
                              "school_enroll", UNEMPLOYMENT_MALE, "unemploy")


def female_enrolment_vs_unemployment(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of female secondary enrolment with female unemployment."""
    return series_correlation(read_indicators(spark, folder), SCHOOL_ENROLMENT_FEMALE,
                              "school_enroll", UNEMPLOYMENT_FEMALE, "unemploy")


def indicator_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlations among the nine analysed indicators."""
    return correlation_matrix(read_indicators(spark, folder))


def indicator_country_year_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Survival and spending indicators side by side per country and year."""
    return wide_series(read_indicators(spark, folder),
                       [(SURVIVAL_TO_65_MALE, "survival_male_65"),
                        (SURVIVAL_TO_65_FEMALE, "survival_female_65"),
                        (HEALTH_SPEND_PER_PERSON, "health_exp")])


def first_pregnancy_age(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated age at first pregnancy per country in 2013."""
    return first_pregnancy(read_indicators(spark, folder))


def first_marriage_age(spark: SparkSession, folder: str) -> DataFrame:
    """Female age at first marriage (plus two) per country in 2013."""
    return first_marriage(read_indicators(spark, folder))


def infant_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Infant mortality (plus two) per country in 2013, highest first."""
    return infant_mortality_rates(read_indicators(spark, folder))


def infant_mortality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with quartiles of the 2013 infant mortality rows."""
    rows = infant_mortality_rates(read_indicators(spark, folder))
    return quartile_summary(rows.select("infant_mortality", F.col("year").cast("double")),
                            ["infant_mortality", "year"])


def marriage_vs_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Age at first marriage beside infant mortality per country in 2013."""
    return marriage_beside_mortality(read_indicators(spark, folder))


def country_indicator_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All indicator values of one country."""
    return country_slice(read_indicators(spark, folder))


def indicator_quartiles_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Per-code summary statistics with exact quartiles for 2013."""
    return quartiles_by_code(read_indicators(spark, folder))


def indicator_value_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-code approximate quartiles over the whole history."""
    return approx_quartiles_by_code(read_indicators(spark, folder))


def repeated_indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows present more than once, with their copies."""
    return repeated_rows(read_indicators(spark, folder))


def indicators_missing_code(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct indicator rows without an indicator code."""
    return missing_code_rows(read_indicators(spark, folder))


def coverage_by_country(ind: DataFrame, codes: Sequence[str] = CORRELATED_CODES, after_year: int = 2000) -> DataFrame:
    """In how many of the years after ``after_year`` each country reports each indicator, and their share.

    Every country of the table has a row for every code, also where it never reports it. The share is
    NULL if the table has no such year. NULL and NaN values are not reports.
    """
    later = F.when(F.col("year") > after_year, F.col("year"))
    years = ind.select(later.alias("year")).distinct().agg(F.count("year").alias("_years"))
    wanted = F.explode(F.array(*map(F.lit, codes))).alias("indicator_code")
    every = ind.select("country_name").distinct().select("country_name", wanted)
    reported = (ind.where(F.col("indicator_code").isin(*codes) & (F.col("year") > after_year)
                          & F.col("value").isNotNull() & ~F.isnan("value"))
                .select("country_name", "indicator_code", "year").distinct()
                .groupBy("country_name", "indicator_code").agg(F.count(F.lit(1)).alias("_reported")))
    n = F.coalesce("_reported", F.lit(0))
    # One row with the number of years beside each country and code.
    return (every.join(reported, ["country_name", "indicator_code"], "left").join(years, F.lit(True))
            .select("country_name", "indicator_code", n.alias("reported_years"), F.try_divide(n, "_years").alias("coverage")))


def indicator_coverage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How fully each country reports the analysed indicators."""
    return coverage_by_country(read_indicators(spark, folder))
