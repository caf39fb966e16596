-- Load attempts, latest status, success and stuck runs per delivery (DuckDB).
WITH files AS (SELECT DISTINCT ON (file_id) file_id, year_be FROM file_manifest ORDER BY file_id),
per_file AS (
  SELECT file_id, count(*) AS attempts, arg_max(status, (started_at, run_id)) AS last_status,
    bool_or(status = 'success') AS succeeded, bool_or(status = 'running' AND finished_at IS NULL) AS stuck
  FROM load_log GROUP BY file_id
)
SELECT f.file_id, f.year_be, CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts, p.last_status,
  coalesce(p.succeeded, FALSE) AS succeeded, coalesce(p.stuck, FALSE) AS stuck
FROM files f LEFT JOIN per_file p ON f.file_id = p.file_id
