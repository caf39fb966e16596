-- Deaths per province and year (DuckDB).
SELECT dead_year, location.province AS province, CAST(count(*) AS BIGINT) AS dead_count FROM fact_accidents GROUP BY 1, 2
