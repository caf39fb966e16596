-- The ten provinces with most deaths per year (DuckDB).
WITH counts AS (
  SELECT dead_year, location.province AS province, CAST(count(*) AS BIGINT) AS dead_count
  FROM fact_accidents WHERE location.province IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dead_year ORDER BY dead_count DESC, province ASC) AS INTEGER) AS rank FROM counts
)
SELECT dead_year, rank, province, dead_count FROM ranked WHERE rank <= 10
