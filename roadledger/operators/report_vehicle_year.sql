-- Deaths per vehicle type and year (DuckDB).
SELECT dead_year, vehicle_merge_final, CAST(count(*) AS BIGINT) AS dead_count FROM fact_accidents GROUP BY 1, 2
