-- Deaths per sex and ten-year age band (DuckDB).
SELECT sex, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, CAST(count(*) AS BIGINT) AS dead_count FROM fact_accidents GROUP BY 1, 2
