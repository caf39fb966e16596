SELECT
    file_id,
    coalesce(landed_lines, 0) AS landed_lines,
    line_count,
    closed_at,
    CASE
        WHEN line_count IS NULL THEN 'open'
        WHEN coalesce(landed_lines, 0) = line_count THEN 'complete'
        WHEN coalesce(landed_lines, 0) < line_count THEN 'short'
        ELSE 'over'
    END AS status
FROM (SELECT file_id, count(*) AS landed_lines FROM death_records GROUP BY file_id)
FULL JOIN delivery_receipts USING (file_id)
