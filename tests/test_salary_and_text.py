"""Salary summaries and word counts on small hand-built rows."""

from __future__ import annotations

import re
from collections import Counter

from tablewright.plans import salary, text
from tablewright.session import scratch_path

PEOPLE = "country string, last_name string, first_name string, salary double, title string"


def _people(spark):
    rows = [("A", "x", "y", 1200.0, "Manager"), ("A", "x", "y", 1200.0, "Manager"),
            ("A", None, "z", None, "MANAGER"), (None, "q", "r", 900.0, None),
            ("B", "s", "t", float("nan"), "Clerk"), ("B", "u", "v", -5.0, "Clerk")]
    return spark.createDataFrame(rows, PEOPLE)


def test_group_summaries_keep_exact_text_and_null_groups(spark):
    people = _people(spark)
    by_country = {r.country: (r.people, r.avg_salary) for r in
                  salary.mean_salary_by_country(people).collect()}
    assert by_country["A"] == (3, 1200.0) and by_country[None] == (1, 900.0)
    titles = {r.title: (r.total_salary, r.people) for r in
              salary.salary_totals_by_title(people).collect()}
    assert titles["Manager"] == (2400.0, 2) and titles["MANAGER"] == (None, 1)
    assert titles[None] == (900.0, 1)


def test_high_earners_use_sql_over_a_view(spark):
    got = salary.salary_over(_people(spark), 1000, view="people_test")
    assert got.columns == ["country", "last_name", "first_name", "salary"]
    assert got.count() == 3
    assert spark.catalog.tableExists("people_test")


def test_top_title_and_total(spark):
    people = _people(spark)
    assert [tuple(r) for r in salary.top_title(people.where("salary < 1e9")).collect()] == [
        ("Manager", 2400.0)]
    (total,) = salary.salary_total(people.where("country = 'A'")).collect()
    assert tuple(total) == (2400.0, 3, 2)


def test_word_count_splits_on_unicode_white_space(spark):
    # Invented text; it mixes tabs, no-break and ideographic spaces with a separator
    # character that is not white space.
    docs = ["The the\tthe cat\n\nsat", None, "　cat sat\x1cdown", "", "  "]
    df = spark.createDataFrame([(d,) for d in docs], "text string")
    expected = Counter(w for d in docs if d for w in
                       re.split(r"[\t\n\x0b\x0c\r \x85\xa0  -   "
                                r"  　]+", d) if w)
    counts = text.count_words(df)
    assert {r.word: r.occurrences for r in counts.collect()} == dict(expected)
    target = scratch_path(spark, "word_count_test")
    text.save_word_counts(counts, target)
    back = {r.word: r.occurrences for r in text.read_word_counts(spark, target).collect()}
    assert back == dict(expected)
