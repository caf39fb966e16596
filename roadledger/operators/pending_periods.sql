-- Announced deliveries without a successful load (DuckDB).
WITH m AS (
  SELECT DISTINCT ON (file_id) file_id, year_be, uri, published_at, version FROM file_manifest ORDER BY file_id
)
SELECT * FROM m WHERE file_id NOT IN (SELECT file_id FROM load_log WHERE status = 'success')
