-- Deaths per cause and year (DuckDB).
SELECT dead_year, cause, CAST(count(*) AS BIGINT) AS dead_count FROM fact_accidents GROUP BY 1, 2
