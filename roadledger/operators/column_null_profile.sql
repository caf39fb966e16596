-- Rows and NULLs per year and column, nested location fields included (DuckDB).
SELECT dead_year, 'dead_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dead_id IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'age' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'sex' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE sex IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'risk_helmet' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE risk_helmet IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'risk_safetybelt' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE risk_safetybelt IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'dead_date_final' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dead_date_final IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'date_rec' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE date_rec IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'time_rec' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE time_rec IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'cause' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cause IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'vehicle_merge_final' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE vehicle_merge_final IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'location.sub_district' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location.sub_district IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'location.district' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location.district IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'location.province' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location.province IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'location.latitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location.latitude IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
UNION ALL
  SELECT dead_year, 'location.longitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location.longitude IS NULL) AS BIGINT) AS null_count FROM fact_accidents GROUP BY dead_year
