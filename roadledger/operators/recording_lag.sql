-- Days from death to record date per year (DuckDB).
WITH lags AS (
  SELECT dead_year,
    datediff('day', TRY_STRPTIME(CAST(dead_date_final AS VARCHAR), '%Y%m%d'), TRY_STRPTIME(CAST(date_rec AS VARCHAR), '%Y%m%d')) AS lag
  FROM fact_accidents
  WHERE dead_date_final BETWEEN 10000101 AND 99991231 AND date_rec BETWEEN 10000101 AND 99991231
)
SELECT dead_year, CAST(count(*) AS BIGINT) AS rows, avg(lag) AS mean_lag, CAST(max(lag) AS BIGINT) AS max_lag,
  CAST(min(lag) AS BIGINT) AS min_lag, CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_rows
FROM lags WHERE lag IS NOT NULL GROUP BY dead_year
