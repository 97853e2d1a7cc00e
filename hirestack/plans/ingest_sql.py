"""Equivalent SQL for the ingest jobs, for cross-checking in another engine (DuckDB dialect).

The statements restate the validation rules over ``ingest_batches`` and ``ingest_records`` for
the four registered schemas (hired_employees, departments, jobs, salary_bands), which are spelt
out in ``DECLARED_FIELDS`` below.
"""

# The declared fields of the registered tables: table, position, field, type, nullable.
DECLARED_FIELDS = """
declared(table_name, pos, field, type, nullable) AS (VALUES
  ('hired_employees', 1, 'id', 'integer', false),
  ('hired_employees', 2, 'name', 'string', false),
  ('hired_employees', 3, 'datetime', 'timestamp', false),
  ('hired_employees', 4, 'department_id', 'integer', false),
  ('hired_employees', 5, 'job_id', 'integer', false),
  ('departments', 1, 'id', 'integer', false),
  ('departments', 2, 'department', 'string', false),
  ('jobs', 1, 'id', 'integer', false),
  ('jobs', 2, 'job', 'string', false),
  ('salary_bands', 1, 'id', 'integer', false),
  ('salary_bands', 2, 'amount', 'decimal(10,2)', true),
  ('salary_bands', 3, 'seen', 'timestamp', true))
"""

INT_OF = ("CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({txt} AS INTEGER) "
          "WHEN {jt} = 'VARCHAR' AND regexp_full_match({txt}, '-?[0-9]+') "
          "THEN TRY_CAST({txt} AS INTEGER) END")
STRING_OF = "CASE WHEN {jt} = 'VARCHAR' THEN {txt} END"
TS_OF = ("CASE WHEN {jt} = 'VARCHAR' AND regexp_full_match({txt}, "
         "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
         "THEN TRY_CAST({txt} || 'Z' AS TIMESTAMPTZ) END")
DECIMAL_OF = ("CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({jt} = 'VARCHAR' AND "
              "regexp_full_match({txt}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) "
              "THEN TRY_CAST({txt} AS DECIMAL(10,2)) END")


def _key(field: str) -> tuple[str, str]:
    path = f"'$.\"{field}\"'"
    return f"json_type(jrec, {path})", f"json_extract_string(jrec, {path})"


def _typed(field: str, template: str) -> str:
    jt, txt = _key(field)
    return template.format(jt=jt, txt=txt)


CHECKED_CTE = f"""
recs AS (
  SELECT *, coalesce(json_type(jrec) = 'OBJECT', false) AS obj FROM (
    SELECT r.batch_id, r.row_no, b.table_name, r.record,
           b.table_name IN ('hired_employees', 'departments', 'jobs', 'salary_bands')
               AS registered,
           CASE WHEN json_valid(r.record) THEN r.record END AS jrec
    FROM ingest_records r JOIN ingest_batches b USING (batch_id)) x),
{DECLARED_FIELDS},
cells AS (
  SELECT r.batch_id, r.row_no, r.table_name, r.record, d.pos, d.field, d.type, d.nullable,
         json_type(r.jrec, '$."' || d.field || '"') AS jt,
         json_extract_string(r.jrec, '$."' || d.field || '"') AS txt
  FROM recs r JOIN declared d ON r.table_name = d.table_name
  WHERE r.obj),
judged AS (
  SELECT *, CASE type
      WHEN 'integer' THEN ({INT_OF.format(jt='jt', txt='txt')})::VARCHAR
      WHEN 'string' THEN {STRING_OF.format(jt='jt', txt='txt')}
      WHEN 'timestamp' THEN ({TS_OF.format(jt='jt', txt='txt')})::VARCHAR
      WHEN 'decimal(10,2)' THEN ({DECIMAL_OF.format(jt='jt', txt='txt')})::VARCHAR
    END AS converted
  FROM cells),
violations AS (
  SELECT batch_id, row_no, table_name, field, record, pos,
         CASE WHEN jt IS NULL AND NOT nullable THEN 'missing_field'
              WHEN jt = 'NULL' AND NOT nullable THEN 'null_value'
              WHEN jt IS NOT NULL AND jt <> 'NULL' AND converted IS NULL THEN 'invalid_type'
         END AS reason
  FROM judged
  UNION ALL
  SELECT batch_id, row_no, table_name, NULL, record, 0, 'malformed_record'
  FROM recs WHERE registered AND NOT obj),
record_violations AS (SELECT * FROM violations WHERE reason IS NOT NULL),
stats AS (
  SELECT r.batch_id, count(*) AS records,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM record_violations v
                                        WHERE v.batch_id = r.batch_id
                                          AND v.row_no = r.row_no)) AS invalid
  FROM recs r GROUP BY r.batch_id),
verdicts AS (
  SELECT b.batch_id, b.table_name, b.submitted_at,
         CAST(coalesce(s.records, 0) AS INTEGER) AS records,
         CASE WHEN b.table_name IN ('hired_employees', 'departments', 'jobs', 'salary_bands')
              THEN CAST(coalesce(s.invalid, 0) AS INTEGER) END AS invalid_records,
         b.table_name IN ('hired_employees', 'departments', 'jobs', 'salary_bands')
             AS registered,
         coalesce(s.records, 0) BETWEEN 1 AND 1000 AS size_ok
  FROM ingest_batches b LEFT JOIN stats s USING (batch_id)),
outcomes AS (
  SELECT *, registered AND size_ok AND invalid_records = 0 AS admitted FROM verdicts),
all_rejects AS (
  SELECT batch_id, row_no, table_name, field, reason, record FROM record_violations
  UNION ALL
  SELECT batch_id, NULL, table_name, NULL, 'unknown_table', NULL FROM outcomes
  WHERE NOT registered
  UNION ALL
  SELECT batch_id, NULL, table_name, NULL, 'batch_size', NULL FROM outcomes
  WHERE NOT size_ok)
"""

HIRE_TYPED = (f"{_typed('id', INT_OF)} AS id, {_typed('name', STRING_OF)} AS name, "
              f"{_typed('datetime', TS_OF)} AS datetime, "
              f"{_typed('department_id', INT_OF)} AS department_id, "
              f"{_typed('job_id', INT_OF)} AS job_id")

BATCH_VERDICTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, table_name, records, invalid_records, coalesce(admitted, false) AS admitted
FROM outcomes
"""

INGEST_BATCHES_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, table_name,
       CASE WHEN coalesce(admitted, false) THEN 'appended' ELSE 'refused' END AS status,
       CAST(CASE WHEN coalesce(admitted, false) THEN records ELSE 0 END AS INTEGER) AS ingested
FROM outcomes
"""

INGEST_APPENDED_ROWS_SQL = f"""
WITH {CHECKED_CTE}
SELECT {HIRE_TYPED}
FROM recs JOIN outcomes o USING (batch_id)
WHERE recs.table_name = 'hired_employees' AND o.admitted
"""

INGEST_REJECTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, CAST(row_no AS INTEGER) AS row_no, table_name, field, reason, record
FROM all_rejects
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT table_name, field, reason, count(*) AS violations, count(DISTINCT batch_id) AS batches
FROM all_rejects GROUP BY table_name, field, reason
"""

INGEST_DAILY_SUMMARY_SQL = f"""
WITH {CHECKED_CTE}
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, table_name, count(*) AS batches,
       count(*) FILTER (WHERE coalesce(admitted, false)) AS appended,
       count(*) FILTER (WHERE NOT coalesce(admitted, false)) AS refused,
       CAST(coalesce(sum(records) FILTER (WHERE coalesce(admitted, false)), 0) AS BIGINT)
           AS records_appended
FROM outcomes GROUP BY 1, 2
"""

INGEST_SALVAGE_SQL = f"""
WITH {CHECKED_CTE}
SELECT r.batch_id, r.row_no, r.table_name, r.record,
       CAST((row_number() OVER (PARTITION BY r.batch_id ORDER BY r.row_no) - 1) // 1000 + 1
            AS INTEGER) AS part
FROM recs r JOIN outcomes o USING (batch_id)
WHERE o.registered AND NOT o.admitted
  AND NOT EXISTS (SELECT 1 FROM record_violations v
                  WHERE v.batch_id = r.batch_id AND v.row_no = r.row_no)
"""

MISSING_FIELDS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, row_no, table_name, field FROM record_violations
WHERE reason = 'missing_field'
"""

NULL_VIOLATIONS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, row_no, table_name, field FROM record_violations WHERE reason = 'null_value'
"""

CONFORM_RECORDS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, row_no, {HIRE_TYPED}
FROM recs WHERE table_name = 'hired_employees' AND obj
"""

CONFORM_ABSENT_COLUMNS_SQL = f"""
WITH {CHECKED_CTE}
SELECT batch_id, row_no, {_typed('id', INT_OF)} AS id,
       {_typed('amount', DECIMAL_OF)} AS amount, {_typed('seen', TS_OF)} AS seen
FROM recs WHERE table_name = 'salary_bands' AND obj
"""

PARSE_TIMESTAMPS_SQL = f"""
WITH {CHECKED_CTE},
t AS (SELECT batch_id, row_no, json_extract_string(jrec, '$."datetime"') AS datetime_text
      FROM recs
      WHERE table_name = 'hired_employees' AND obj
        AND json_type(jrec, '$."datetime"') IS NOT NULL
        AND json_type(jrec, '$."datetime"') <> 'NULL')
SELECT batch_id, row_no, datetime_text,
       CASE WHEN regexp_full_match(datetime_text,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(datetime_text || 'Z' AS TIMESTAMPTZ) END AS ingest_value,
       CASE WHEN regexp_full_match(datetime_text,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(datetime_text, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
                               THEN datetime_text ELSE datetime_text || 'Z' END AS TIMESTAMPTZ)
       END AS lenient_value
FROM t
"""

SCHEMA_REGISTRY_SQL = """
SELECT table_name, CAST(f.pos AS INTEGER) AS position, f.field, f.type, f.nullable FROM (
  SELECT table_name,
         unnest(range(1, CAST(json_array_length(schema_json, '$.fields') AS BIGINT) + 1)) AS pos,
         schema_json
  FROM table_schemas) s,
LATERAL (SELECT s.pos AS pos,
                json_extract_string(s.schema_json, '$.fields[' || (s.pos - 1) || '].name') AS field,
                json_extract_string(s.schema_json, '$.fields[' || (s.pos - 1) || '].type') AS type,
                CAST(json_extract(s.schema_json, '$.fields[' || (s.pos - 1) || '].nullable')
                     AS BOOLEAN) AS nullable) f
"""

RETRY_BATCHES_SQL = """
WITH b AS (
  SELECT r.batch_id, i.table_name, count(*) AS records,
         list_sort(list(r.row_no::VARCHAR || chr(1) || r.record)) AS content
  FROM ingest_records r JOIN ingest_batches i USING (batch_id)
  GROUP BY r.batch_id, i.table_name),
f AS (SELECT *, min(batch_id) OVER (PARTITION BY table_name, content) AS original_batch_id
      FROM b)
SELECT batch_id, table_name, CAST(records AS INTEGER) AS records, original_batch_id
FROM f WHERE batch_id <> original_batch_id
"""

LATE_BATCHES_SQL = """
SELECT batch_id, table_name, submitted_at, latest_before,
       (epoch_us(latest_before) - epoch_us(submitted_at)) / 1e6 AS lag_seconds
FROM (SELECT *, max(submitted_at) OVER (ORDER BY batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
      FROM ingest_batches) b
WHERE submitted_at < latest_before
"""

PARSE_RECORDS_SQL = """
SELECT batch_id, row_no,
       CASE WHEN json_type(jrec) = 'OBJECT' THEN
         map_from_entries(list_transform(json_keys(jrec), lambda k: {
           'key': k, 'value': json_extract_string(jrec, '$."' || k || '"')}))
       END AS fields
FROM (SELECT batch_id, row_no, CASE WHEN json_valid(record) THEN record END AS jrec
      FROM ingest_records) r
"""
