"""Staff salary summaries over the people table.

Groups are exact text (``'Manager'`` and ``'MANAGER'`` differ, a NULL country
or title is a group of its own); every aggregate is partial per task, so a
country or title holding a large share of the rows is summed map-side before
the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import drop_null_rows
from tablewright.operators.profiling import schema_report
from tablewright.session import scratch_path, unique_name
from tablewright.sources.files import read_files, read_table, write_files
from tablewright.sources.tables import sql_over_view

log = logging.getLogger(__name__)

PEOPLE_TABLE = "people"

# People above a salary threshold, selected with SQL over a registered view.
HIGH_EARNERS_SQL = (
    "SELECT country, last_name, first_name, salary FROM {view} WHERE salary > :threshold"
)


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    """The people table of a table folder."""
    return read_table(spark, folder, PEOPLE_TABLE)


def mean_salary_by_country(people: DataFrame) -> DataFrame:
    """Mean salary (NULLs ignored) and head count (every row) per country."""
    return (people.groupBy("country")
            .agg(F.avg("salary").alias("avg_salary"), F.count(F.lit(1)).alias("people")))


def salary_over(people: DataFrame, threshold: float = 1000, view: str | None = None) -> DataFrame:
    """People paid more than ``threshold``, selected by SQL over ``people`` registered as ``view``.

    Without ``view``, a name that no other view has is taken. NULL salaries fail the test; NaN compares above every number, as in Spark SQL.
    """
    view = view or unique_name("people")
    return sql_over_view(people, view, HIGH_EARNERS_SQL.format(view=view),
                         threshold=float(threshold))


def salary_totals_by_title(people: DataFrame) -> DataFrame:
    """Total salary and head count per title."""
    return (people.groupBy("title")
            .agg(F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("people")))


def top_title(people: DataFrame) -> DataFrame:
    """The title with the highest total salary; ties go to the smallest title."""
    totals = (people.where(F.col("title").isNotNull()).groupBy("title")
              .agg(F.sum("salary").alias("total_salary"))
              .where(F.col("total_salary").isNotNull()))
    return totals.orderBy(F.col("total_salary").desc(), F.col("title").asc()).limit(1)


def salary_total(people: DataFrame) -> DataFrame:
    """Total salary, row count and salaried row count over the whole table."""
    return people.agg(F.sum("salary").alias("total_salary"),
                      F.count(F.lit(1)).alias("people"),
                      F.count("salary").alias("salaried"))


def clean_people(people: DataFrame, target: str) -> DataFrame:
    """Publish people without missing values or repeats to ``target``, replacing earlier output; return them as written.

    Text loses the white space around it and is lower-cased, so people who differ only in that are one.
    """
    complete, kept = Observation("complete_people"), Observation("published_people")
    rows = drop_null_rows(people).observe(complete, F.count(F.lit(1)).alias("rows"))
    outer = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
    plain = {f.name: F.lower(F.regexp_replace(f.name, outer, "")) for f in people.schema if f.dataType.typeName() == "string"}
    write_files(rows.withColumns(plain).distinct().observe(kept, F.count(F.lit(1)).alias("rows")), target)
    log.info("people without missing values: %s; without repeats: %s", complete.get["rows"], kept.get["rows"])
    return read_files(people.sparkSession, target)


def title_summary(people: DataFrame) -> DataFrame:
    """People, total and mean salary per title."""
    return people.groupBy("title").agg(F.count(F.lit(1)).alias("people"), F.sum("salary").alias("total_salary"), F.avg("salary").alias("avg_salary"))


# ---------------------------------------------------------------- queries over a table folder


def salary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and head count per country, after reporting the input schema."""
    people = read_people(spark, folder)
    log.info("people schema: %s", people.schema.simpleString())
    return mean_salary_by_country(people)


def high_earners(spark: SparkSession, folder: str, threshold: float = 1000) -> DataFrame:
    """People paid more than the threshold, by SQL over a view."""
    return salary_over(read_people(spark, folder), threshold)


def salary_sum_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Total salary per job title."""
    return salary_totals_by_title(read_people(spark, folder))


def top_salaried_title(spark: SparkSession, folder: str) -> DataFrame:
    """The job title with the highest total salary."""
    return top_title(read_people(spark, folder))


def total_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Total salary of all people."""
    return salary_total(read_people(spark, folder))


def people_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column positions, names and types of the people table."""
    return schema_report(spark, read_people(spark, folder))


def people_clean_and_summarise(spark: SparkSession, folder: str) -> DataFrame:
    """The whole staff job: clean and publish the people, then summarise what was written."""
    written = clean_people(read_people(spark, folder), scratch_path(spark, "clean_people"))
    for row in [*written.describe().collect(), *top_title(written).collect()]:
        log.info("%s", row.asDict())
    return title_summary(written)
