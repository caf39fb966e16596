-- Deaths per ten-year age band and year (DuckDB).
SELECT dead_year, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, CAST(count(*) AS BIGINT) AS dead_count
FROM fact_accidents GROUP BY 1, 2
