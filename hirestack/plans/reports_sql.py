"""Equivalent SQL for the reports and quality checks, for cross-checking in another engine.

Each constant states what one job returns as plain SQL over the tables ``hired_employees``,
``departments`` and ``jobs``; ``{year}`` and ``{next_year}`` are filled in by ``for_year``. The
statements use only portable SQL plus DuckDB's ``timezone('UTC', ts)`` to read UTC calendar
fields, and cast counts to BIGINT and calendar fields to INTEGER.
"""

IN_YEAR = ("h.datetime >= TIMESTAMPTZ '{year}-01-01 00:00:00+00' "
           "AND h.datetime < TIMESTAMPTZ '{next_year}-01-01 00:00:00+00'")

HIRES_IN_YEAR_SQL = f"""
SELECT h.id, h.name, h.datetime, h.department_id, h.job_id
FROM hired_employees h WHERE {IN_YEAR}
"""

HIRE_CALENDAR_SQL = """
SELECT id, datetime,
       CAST(year(timezone('UTC', datetime)) AS INTEGER) AS year,
       CAST(quarter(timezone('UTC', datetime)) AS INTEGER) AS quarter
FROM hired_employees
"""

HIRES_WITH_DEPARTMENT_SQL = f"""
SELECT h.id, h.datetime, h.department_id, d.department
FROM hired_employees h JOIN departments d ON h.department_id = d.id
WHERE {IN_YEAR}
"""

HIRES_STAR_JOIN_SQL = """
SELECT h.id, h.datetime, d.department, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
"""

COUNT_BY_KEYS_SQL = """
SELECT department_id, job_id, count(*) AS count
FROM hired_employees GROUP BY department_id, job_id
"""

HIRING_QUARTERLY_SQL = f"""
SELECT d.department, j.job, CAST(quarter(timezone('UTC', h.datetime)) AS INTEGER) AS quarter,
       count(*) AS count
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE {IN_YEAR}
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""

DEPARTMENT_COUNTS_SQL = f"""
SELECT d.id, d.department, count(*) AS count
FROM hired_employees h JOIN departments d ON h.department_id = d.id
WHERE {IN_YEAR}
GROUP BY d.id, d.department
"""

MEAN_GROUP_COUNT_SQL = f"""
SELECT CAST({{year}} AS INTEGER) AS year, count(*) AS departments, avg(count) AS mean
FROM ({DEPARTMENT_COUNTS_SQL}) c
"""

DEPARTMENTS_ABOVE_AVERAGE_SQL = f"""
SELECT id, department, count FROM ({DEPARTMENT_COUNTS_SQL}) c
WHERE count > (SELECT avg(count) FROM ({DEPARTMENT_COUNTS_SQL}) m)
ORDER BY count DESC, id, department
"""

JOBS_ABOVE_AVERAGE_SQL = f"""
WITH c AS (
  SELECT j.id, j.job, count(*) AS count
  FROM hired_employees h JOIN jobs j ON h.job_id = j.id
  WHERE {IN_YEAR}
  GROUP BY j.id, j.job)
SELECT id, job, count FROM c WHERE count > (SELECT avg(count) FROM c)
ORDER BY count DESC, id, job
"""

STACK_OFFSETS_BY_JOB_SQL = f"""
WITH q AS ({HIRING_QUARTERLY_SQL}),
s AS (SELECT quarter, job, CAST(sum(count) AS BIGINT) AS hires FROM q
      WHERE job IS NOT NULL GROUP BY quarter, job)
SELECT quarter, job, hires,
       CAST(coalesce(sum(hires) OVER (PARTITION BY quarter ORDER BY job
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bottom
FROM s
"""

HIRING_STACKED_SQL = f"""
WITH q AS ({HIRING_QUARTERLY_SQL}),
s AS (SELECT quarter, department, CAST(sum(count) AS BIGINT) AS hires FROM q
      WHERE department IS NOT NULL GROUP BY quarter, department),
grid AS (SELECT qs.quarter, ds.department
         FROM (SELECT DISTINCT quarter FROM s) qs, (SELECT DISTINCT department FROM s) ds),
cells AS (SELECT g.quarter, g.department, coalesce(s.hires, 0) AS hires
          FROM grid g LEFT JOIN s ON g.quarter = s.quarter AND g.department = s.department)
SELECT quarter, department, CAST(hires AS BIGINT) AS hires,
       CAST(coalesce(sum(hires) OVER (PARTITION BY quarter ORDER BY department
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bottom
FROM cells ORDER BY quarter, department
"""

SHARE_COLUMNS = """
       100.0 * count / sum(count) OVER () AS pct,
       CAST(floor((2000 * count + sum(count) OVER ()) / (2 * sum(count) OVER ())) AS BIGINT)
           AS tenths
"""

LABEL_FROM_TENTHS = "(tenths // 10)::VARCHAR || '.' || (tenths % 10)::VARCHAR || '%' AS label"

DEPARTMENT_SHARES_SQL = f"""
SELECT id, department, count, pct, {LABEL_FROM_TENTHS} FROM (
  SELECT id, department, count, {SHARE_COLUMNS}
  FROM ({DEPARTMENTS_ABOVE_AVERAGE_SQL}) a) s
ORDER BY count DESC, id, department
"""

DEPARTMENT_SHARE_OF_TOTAL_SQL = f"""
SELECT id, department, count, pct, {LABEL_FROM_TENTHS} FROM (
  SELECT id, department, count, {SHARE_COLUMNS}
  FROM ({DEPARTMENT_COUNTS_SQL}) a) s
ORDER BY count DESC, id, department
"""

HIRING_QUARTERLY_ALL_YEARS_SQL = """
SELECT CAST(year(timezone('UTC', h.datetime)) AS INTEGER) AS year, d.department, j.job,
       CAST(quarter(timezone('UTC', h.datetime)) AS INTEGER) AS quarter, count(*) AS count
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DEPARTMENTS_ABOVE_AVERAGE_ALL_YEARS_SQL = """
WITH c AS (
  SELECT CAST(year(timezone('UTC', h.datetime)) AS INTEGER) AS year, d.id, d.department,
         count(*) AS count
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE h.datetime IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT year, id, department, count FROM (
  SELECT *, avg(count) OVER (PARTITION BY year) AS mean FROM c) x
WHERE count > mean
"""

HIRES_BY_DEPARTMENT_YEAR_SQL = """
SELECT d.id AS department_id, d.department,
       CAST(year(timezone('UTC', h.datetime)) AS INTEGER) AS year, count(*) AS count
FROM hired_employees h JOIN departments d ON h.department_id = d.id
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

REPORT_RECONCILIATION_SQL = """
WITH dm AS (SELECT id, count(*) AS m FROM departments WHERE id IS NOT NULL GROUP BY id),
     jm AS (SELECT id, count(*) AS m FROM jobs WHERE id IS NOT NULL GROUP BY id),
     h AS (SELECT CAST(year(timezone('UTC', h.datetime)) AS INTEGER) AS year,
                  coalesce(dm.m, 0) AS dm, coalesce(jm.m, 0) AS jm
           FROM hired_employees h
           LEFT JOIN dm ON h.department_id = dm.id
           LEFT JOIN jm ON h.job_id = jm.id
           WHERE h.datetime IS NOT NULL)
SELECT year, count(*) AS hires,
       CAST(sum(dm * jm) AS BIGINT) AS quarterly_total,
       CAST(sum(dm) AS BIGINT) AS department_total,
       count(*) FILTER (WHERE dm = 0) AS unknown_department,
       count(*) FILTER (WHERE jm = 0) AS unknown_job
FROM h GROUP BY year
"""

ORPHAN_HIRES_SQL = """
SELECT h.*,
       CASE WHEN d.id IS NULL AND j.id IS NULL THEN 'both'
            WHEN d.id IS NULL THEN 'department' ELSE 'job' END AS missing
FROM hired_employees h
LEFT JOIN (SELECT DISTINCT id FROM departments WHERE id IS NOT NULL) d
       ON h.department_id = d.id
LEFT JOIN (SELECT DISTINCT id FROM jobs WHERE id IS NOT NULL) j ON h.job_id = j.id
WHERE d.id IS NULL OR j.id IS NULL
"""

DUPLICATE_HIRE_IDS_SQL = """
SELECT id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT id, name, datetime, department_id, job_id, count(*) AS copies
      FROM hired_employees WHERE id IS NOT NULL
      GROUP BY id, name, datetime, department_id, job_id) r
GROUP BY id HAVING sum(copies) > 1
"""

DUPLICATE_DIMENSION_IDS_SQL = """
WITH r AS (SELECT 'departments' AS table_name, id, department AS name FROM departments
           UNION ALL SELECT 'jobs', id, job FROM jobs)
SELECT table_name, id, count(*) AS rows,
       list_sort(list_distinct(list(name))) AS names
FROM r WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
"""

NAME_COLLISIONS_SQL = """
WITH r AS (SELECT 'departments' AS table_name, id, department AS name FROM departments
           UNION ALL SELECT 'jobs', id, job FROM jobs)
SELECT table_name, name, list_sort(list_distinct(list(id))) AS ids
FROM r WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY table_name, name HAVING count(DISTINCT id) > 1
"""

STAR_NULL_COUNTS_SQL = """
SELECT 'hired_employees' AS table_name, 'id' AS column_name, count(*) AS rows,
       count(*) - count(id) AS nulls FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'name' AS column_name, count(*) AS rows,
       count(*) - count(name) AS nulls FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'datetime' AS column_name, count(*) AS rows,
       count(*) - count(datetime) AS nulls FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'department_id' AS column_name, count(*) AS rows,
       count(*) - count(department_id) AS nulls FROM hired_employees
UNION ALL
SELECT 'hired_employees' AS table_name, 'job_id' AS column_name, count(*) AS rows,
       count(*) - count(job_id) AS nulls FROM hired_employees
UNION ALL
SELECT 'departments' AS table_name, 'id' AS column_name, count(*) AS rows,
       count(*) - count(id) AS nulls FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, count(*) AS rows,
       count(*) - count(department) AS nulls FROM departments
UNION ALL
SELECT 'jobs' AS table_name, 'id' AS column_name, count(*) AS rows,
       count(*) - count(id) AS nulls FROM jobs
UNION ALL
SELECT 'jobs' AS table_name, 'job' AS column_name, count(*) AS rows,
       count(*) - count(job) AS nulls FROM jobs
"""

TABLE_SCAN_SQL = "SELECT * FROM hired_employees"

HIRE_NAME_ISSUES_SQL = r"""
SELECT id, name, issues FROM (
  SELECT id, name, list_filter([
      CASE WHEN name IS NULL THEN 'missing' END,
      CASE WHEN trim(name) = '' THEN 'empty' END,
      CASE WHEN trim(name) <> '' AND trim(name) <> name THEN 'padded' END,
      CASE WHEN upper(name) = name AND lower(name) <> name THEN 'upper_case' END,
      CASE WHEN contains(name, ',') THEN 'comma' END,
      CASE WHEN length(name) > 1000 THEN 'long' END,
      CASE WHEN regexp_matches(name, '[^\x00-\x7F]') THEN 'non_ascii' END],
    lambda x: x IS NOT NULL) AS issues
  FROM hired_employees) t
WHERE len(issues) > 0
"""


def for_year(sql: str, year: int) -> str:
    """Fill the year placeholders of a statement."""
    return sql.replace("{year}", str(year)).replace("{next_year}", str(year + 1))

HIRING_TREND_SQL = """
WITH joined AS (
  SELECT d.id, d.department, CAST(date_trunc('month', h.datetime) AS DATE) AS month
  FROM hired_employees h JOIN departments d ON h.department_id = d.id WHERE h.datetime IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM joined),
monthly AS (
  SELECT m.month, g.id, g.department, count(j.id) AS hires
  FROM months m CROSS JOIN (SELECT DISTINCT id, department FROM joined) g
  LEFT JOIN joined j ON j.month = m.month AND j.id = g.id AND j.department IS NOT DISTINCT FROM g.department
  GROUP BY ALL),
trend AS (
  SELECT *, CAST(sum(hires) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_12,
         CAST(coalesce(sum(hires) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), 0) AS BIGINT) AS previous_12
  FROM monthly WINDOW w AS (PARTITION BY id, department ORDER BY month))
SELECT *, CASE WHEN previous_12 > 0 THEN 100.0 * (last_12 - previous_12) / previous_12 END AS change_pct FROM trend
"""

HIRE_DOUBLE_ENTRIES_SQL = """
WITH spelled AS (
  SELECT id, CAST(datetime AS DATE) AS day, lower(trim(
    CASE WHEN length(name) - length(replace(name, ',', '')) = 1
         THEN trim(split_part(name, ',', 2), ' ') || ' ' || trim(split_part(name, ',', 1), ' ') ELSE name END, ' ')) AS name
  FROM hired_employees WHERE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL)
SELECT name, day, list_sort(list(DISTINCT id)) AS ids
FROM spelled WHERE name <> '' GROUP BY name, day HAVING count(DISTINCT id) > 1
"""
