"""Equivalent SQL for the snapshot catalogue jobs, for cross-checking in another engine (DuckDB).

The statements read the store listing ``backup_files`` and the registry ``table_schemas``.
"""

STATES_CTE = r"""
dirs AS (
  SELECT path AS dir_path, split_part(path, '/', 2) AS table_name,
         split_part(path, '/', 3) AS snapshot_id
  FROM backup_files WHERE is_dir AND regexp_full_match(path, '[^/]+/[^/]+/[^/]+')),
files AS (
  SELECT regexp_extract(path, '^([^/]+/[^/]+/[^/]+)/', 1) AS dir_path,
         regexp_extract(path, '([^/]+)$', 1) AS name, length
  FROM backup_files WHERE NOT is_dir AND regexp_matches(path, '^[^/]+/[^/]+/[^/]+/')),
contents AS (
  SELECT dir_path,
         count(*) FILTER (WHERE name LIKE '%.avro' AND NOT starts_with(name, '.')
                                AND NOT starts_with(name, '_')) AS files,
         coalesce(sum(length) FILTER (WHERE name LIKE '%.avro' AND NOT starts_with(name, '.')
                                      AND NOT starts_with(name, '_')), 0) AS bytes,
         bool_or(name = '_SUCCESS') AS complete
  FROM files GROUP BY dir_path),
states AS (
  SELECT d.table_name, d.snapshot_id,
         CAST(coalesce(c.files, 0) AS INTEGER) AS files,
         CAST(coalesce(c.bytes, 0) AS BIGINT) AS bytes,
         coalesce(c.complete, false) AS complete,
         d.table_name IN (SELECT table_name FROM table_schemas) AS registered,
         CASE WHEN regexp_full_match(d.snapshot_id, '[0-9]{8}T[0-9]{6}Z')
              THEN TRY_CAST(substr(d.snapshot_id, 1, 4) || '-' || substr(d.snapshot_id, 5, 2)
                   || '-' || substr(d.snapshot_id, 7, 2) || ' ' || substr(d.snapshot_id, 10, 2)
                   || ':' || substr(d.snapshot_id, 12, 2) || ':' || substr(d.snapshot_id, 14, 2)
                   || 'Z' AS TIMESTAMPTZ) END AS taken_at
  FROM dirs d LEFT JOIN contents c USING (dir_path))
"""

SNAPSHOT_IDS_SQL = f"""
WITH {STATES_CTE}
SELECT table_name, snapshot_id, taken_at FROM states
"""

SNAPSHOT_CATALOG_SQL = f"""
WITH {STATES_CTE}
SELECT table_name, snapshot_id,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY snapshot_id) AS INTEGER) AS seq,
       files, bytes, complete
FROM states WHERE files > 0
"""

BACKUP_STORAGE_SUMMARY_SQL = f"""
WITH {STATES_CTE}
SELECT table_name, count(*) AS snapshots,
       count(*) FILTER (WHERE registered AND taken_at IS NOT NULL AND files > 0 AND complete)
           AS restorable,
       CAST(sum(bytes) AS BIGINT) AS data_bytes,
       max(snapshot_id) FILTER (WHERE registered AND taken_at IS NOT NULL AND files > 0
                                AND complete) AS latest_restorable
FROM states GROUP BY table_name
"""

UNRESTORABLE_SNAPSHOTS_SQL = f"""
WITH {STATES_CTE}
SELECT table_name, snapshot_id, 'unregistered_table' AS reason FROM states WHERE NOT registered
UNION ALL
SELECT table_name, snapshot_id, 'malformed_id' FROM states WHERE taken_at IS NULL
UNION ALL
SELECT table_name, snapshot_id, 'no_data' FROM states WHERE files = 0
UNION ALL
SELECT table_name, snapshot_id, 'no_success' FROM states WHERE NOT complete
"""

SNAPSHOT_EXPIRY_SQL = f"""
WITH {STATES_CTE},
restorable AS (SELECT * FROM states WHERE registered AND taken_at IS NOT NULL AND files > 0 AND complete)
SELECT s.table_name, s.snapshot_id,
       (SELECT count(*) FROM files f
        WHERE f.dir_path = 'backups/' || s.table_name || '/' || s.snapshot_id) AS files,
       (SELECT CAST(coalesce(sum(length), 0) AS BIGINT) FROM files f
        WHERE f.dir_path = 'backups/' || s.table_name || '/' || s.snapshot_id) AS bytes
FROM states s
WHERE s.taken_at IS NOT NULL
  AND (SELECT count(*) FROM restorable r
       WHERE r.table_name = s.table_name AND r.taken_at > s.taken_at) >= 3
"""

RESTORE_SETS_SQL = f"""
WITH {STATES_CTE},
restorable AS (SELECT * FROM states WHERE registered AND taken_at IS NOT NULL AND files > 0 AND complete),
wanted AS (
  SELECT r.snapshot_id AS hires_snapshot_id, r.taken_at, t.table_name
  FROM restorable r, table_schemas t
  WHERE r.table_name = 'hired_employees' AND t.table_name <> 'hired_employees')
SELECT w.hires_snapshot_id, w.table_name, max(r.snapshot_id) AS snapshot_id,
       CAST(epoch(w.taken_at) - epoch(max(r.taken_at)) AS BIGINT) AS age_seconds
FROM wanted w LEFT JOIN restorable r ON r.table_name = w.table_name AND r.taken_at <= w.taken_at
GROUP BY w.hires_snapshot_id, w.table_name, w.taken_at
"""
