"""Reference SQL for the salary queries, written for DuckDB over the ``people`` table."""

SALARY_BY_COUNTRY = """
SELECT country, AVG(salary) AS avg_salary, COUNT(*) AS people FROM people GROUP BY country
"""

HIGH_EARNERS = """
SELECT country, last_name, first_name, salary FROM people WHERE salary > 1000
"""

SALARY_SUM_BY_TITLE = """
SELECT title, SUM(salary) AS total_salary, COUNT(*) AS people FROM people GROUP BY title
"""

TOP_SALARIED_TITLE = """
SELECT title, SUM(salary) AS total_salary FROM people WHERE title IS NOT NULL
GROUP BY title HAVING SUM(salary) IS NOT NULL
ORDER BY total_salary DESC, title ASC LIMIT 1
"""

TOTAL_SALARY = """
SELECT SUM(salary) AS total_salary, COUNT(*) AS people, COUNT(salary) AS salaried FROM people
"""

PEOPLE_CLEAN_AND_SUMMARISE = r"""
WITH plain AS (
  SELECT DISTINCT salary, COLUMNS(* EXCLUDE (salary)).lower().regexp_replace('^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
  FROM people WHERE salary IS NOT NULL AND NOT isnan(salary)
)
SELECT title, COUNT(*) AS people, SUM(salary) AS total_salary, AVG(salary) AS avg_salary
FROM plain WHERE title IS NOT NULL AND country IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY title
"""
