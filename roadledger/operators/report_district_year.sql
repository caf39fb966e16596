-- Deaths per province, district and year (DuckDB).
SELECT dead_year, location.province AS province, location.district AS district, CAST(count(*) AS BIGINT) AS dead_count
FROM fact_accidents GROUP BY 1, 2, 3
