"""Equivalent SQL for the CSV load jobs, for cross-checking in another engine (DuckDB dialect).

The statements restate the load rules over ``extract_lines``: fields split at commas outside
double quotes, quotes removed, empty fields NULL; integers are an optional minus and digits
within 32 bits; timestamps are ISO date and time with 'T' or a blank, optional fraction and
zone (UTC by default), on real dates. Only the hire, department and job schemas are covered.
"""

# Positional text fields of every non-blank extract line, with the table its file loads into.
FIELDS_CTE = r"""
fields AS (
  SELECT file, line_no, line,
         regexp_extract(file, '([^/]+?)(_[0-9]+)?\.csv$', 1) AS table_name,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda x: nullif(replace(x, '"', ''), '')) AS f
  FROM extract_lines
  WHERE trim(line) <> '')
"""

INT_FIELD = "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END"

TS_FIELD = (
    "CASE WHEN regexp_full_match(f[{i}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:"
    "[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') "
    "THEN TRY_CAST(CASE WHEN regexp_matches(f[{i}], '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
    "THEN f[{i}] ELSE f[{i}] || 'Z' END AS TIMESTAMPTZ) END")

HIRE_COLUMNS = (f"{INT_FIELD.format(i=1)} AS id, f[2] AS name, {TS_FIELD.format(i=3)} AS datetime, "
                f"{INT_FIELD.format(i=4)} AS department_id, {INT_FIELD.format(i=5)} AS job_id")

TYPED_HIRES_CTE = f"""
typed AS (
  SELECT file, line_no, line, {HIRE_COLUMNS}
  FROM fields WHERE table_name = 'hired_employees')
"""

CSV_SCAN_UNTYPED_SQL = f"""
WITH {FIELDS_CTE}
SELECT file, line_no, f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4
FROM fields WHERE table_name = 'hired_employees'
"""

CSV_SCAN_TYPED_SQL = f"""
WITH {FIELDS_CTE}, {TYPED_HIRES_CTE}
SELECT file, line_no, id, name, datetime, department_id, job_id FROM typed
"""

CSV_LOAD_TABLE_SQL = f"""
WITH {FIELDS_CTE}, {TYPED_HIRES_CTE}
SELECT id, name, datetime, department_id, job_id FROM typed
WHERE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL
  AND department_id IS NOT NULL AND job_id IS NOT NULL
"""

CSV_DROPPED_ROWS_SQL = f"""
WITH {FIELDS_CTE}, {TYPED_HIRES_CTE}
SELECT file, line_no, line,
       list_filter(['id', 'name', 'datetime', 'department_id', 'job_id'],
                   lambda c, i: [id IS NULL, name IS NULL, datetime IS NULL,
                              department_id IS NULL, job_id IS NULL][i]) AS null_fields
FROM typed
WHERE id IS NULL OR name IS NULL OR datetime IS NULL
   OR department_id IS NULL OR job_id IS NULL
"""

DROP_INCOMPLETE_SQL = f"""
WITH {FIELDS_CTE}
SELECT table_name, line_no, {INT_FIELD.format(i=1)} AS id, f[2] AS name
FROM fields
WHERE table_name IN ('departments', 'jobs')
  AND {INT_FIELD.format(i=1)} IS NOT NULL AND f[2] IS NOT NULL
"""

WRITTEN_CTE = f"""
judged AS (
  SELECT file, table_name,
         CASE table_name
           WHEN 'hired_employees' THEN {INT_FIELD.format(i=1)} IS NOT NULL AND f[2] IS NOT NULL
                AND {TS_FIELD.format(i=3)} IS NOT NULL AND {INT_FIELD.format(i=4)} IS NOT NULL
                AND {INT_FIELD.format(i=5)} IS NOT NULL
           WHEN 'departments' THEN {INT_FIELD.format(i=1)} IS NOT NULL AND f[2] IS NOT NULL
           WHEN 'jobs' THEN {INT_FIELD.format(i=1)} IS NOT NULL AND f[2] IS NOT NULL
           ELSE false END AS written
  FROM fields)
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {FIELDS_CTE}, {WRITTEN_CTE}
SELECT file, table_name, count(*) AS read, count(*) FILTER (WHERE written) AS written,
       count(*) - count(*) FILTER (WHERE written) AS dropped
FROM judged GROUP BY file, table_name
"""

CSV_LOAD_ALL_SQL = f"""
WITH {FIELDS_CTE}, {WRITTEN_CTE}
SELECT table_name, count(*) AS read,
       count(*) - count(*) FILTER (WHERE written) AS dropped,
       count(*) FILTER (WHERE written) AS written
FROM judged WHERE table_name IN ('departments', 'jobs', 'hired_employees')
GROUP BY table_name
"""

MIGRATION_AUDIT_SQL = f"""
WITH {FIELDS_CTE}, {TYPED_HIRES_CTE},
named AS (
  SELECT table_name, file, line_no, {INT_FIELD.format(i=1)} AS id, f[2] AS name
  FROM fields WHERE table_name IN ('departments', 'jobs')),
unmatched AS (
  SELECT 'hired_employees' AS table_name, file, line_no, id FROM typed t
  WHERE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL
    AND department_id IS NOT NULL AND job_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM hired_employees h
                    WHERE h.id = t.id AND h.name = t.name AND h.datetime = t.datetime
                      AND h.department_id = t.department_id AND h.job_id = t.job_id)
  UNION ALL
  SELECT table_name, file, line_no, id FROM named n
  WHERE id IS NOT NULL AND name IS NOT NULL
    AND NOT (table_name = 'departments' AND EXISTS (SELECT 1 FROM departments d WHERE d.id = n.id AND d.department = n.name))
    AND NOT (table_name = 'jobs' AND EXISTS (SELECT 1 FROM jobs j WHERE j.id = n.id AND j.job = n.name))),
held AS (
  SELECT DISTINCT 'hired_employees' AS table_name, id FROM hired_employees
  UNION SELECT 'departments', id FROM departments UNION SELECT 'jobs', id FROM jobs)
SELECT u.table_name, u.file, u.line_no, u.id, CASE WHEN h.id IS NULL THEN 'missing' ELSE 'changed' END AS state
FROM unmatched u LEFT JOIN held h ON h.table_name = u.table_name AND h.id = u.id
"""
