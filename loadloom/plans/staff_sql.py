"""DuckDB reference SQL for the staff queries."""

STAFF_PREDICATE_MASK = """
SELECT staff_id, name, job, (salary <= 100000 AND age < 40 AND starts_with(job, 'A')) IS TRUE AS is_match FROM staff
"""

STAFF_SEARCHES = """
WITH listed AS (SELECT *, row_number() OVER (ORDER BY staff_id) - 1 AS pos FROM staff),
young AS (SELECT * FROM listed WHERE age < 40)
SELECT 2 AS search_no, staff_id, pos, name, age, salary, job FROM young WHERE salary >= 100000 AND starts_with(job, 'D')
UNION ALL
SELECT 1, staff_id, NULL, name, NULL, NULL, job FROM young WHERE salary >= 100000 AND starts_with(job, 'D')
UNION ALL
SELECT 3, staff_id, NULL, name, age, salary, job FROM young WHERE salary <= 100000 AND starts_with(job, 'C')
UNION ALL
SELECT 4, staff_id, NULL, name, age, salary, NULL FROM young WHERE salary >= 100000 AND starts_with(job, 'P')
UNION ALL
SELECT 5, staff_id, NULL, name, age, salary, job FROM young WHERE salary <= 100000 AND starts_with(job, 'A')
"""
