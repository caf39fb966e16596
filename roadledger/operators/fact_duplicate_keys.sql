-- Merge keys held by several fact rows, and NULL-id groups per year (DuckDB).
WITH whole AS (
  SELECT dead_id, dead_year, count(*) AS copies FROM fact_accidents
  GROUP BY dead_id, dead_year, age, sex, risk_helmet, risk_safetybelt, dead_date_final, date_rec, time_rec, cause, vehicle_merge_final,
    location.sub_district, location.district, location.province, location.latitude, location.longitude
)
SELECT dead_id, dead_year, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM whole GROUP BY dead_id, dead_year
HAVING (dead_id IS NULL AND sum(copies) >= 1) OR sum(copies) >= 2
