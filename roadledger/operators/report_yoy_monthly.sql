-- Deaths per year and month beside the same month a year earlier (DuckDB).
WITH dim_date AS (
  SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key,
    d AS date_id,
    CAST(year(d) AS BIGINT) AS year,
    CAST(month(d) AS BIGINT) AS month,
    monthname(d) AS month_name,
    CAST(day(d) AS BIGINT) AS day_of_month,
    CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
    dayname(d) AS day_name,
    dayofweek(d) IN (0, 6) AS is_weekend,
    CAST(strftime(d, '%U') AS BIGINT) AS week_of_year
  FROM (SELECT CAST(unnest(generate_series(DATE '2008-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
),
dated AS (
  SELECT d.* FROM fact_accidents f JOIN dim_date d ON f.dead_date_final = d.date_key
),
ym AS (SELECT year, month, CAST(count(*) AS BIGINT) AS dead_count FROM dated GROUP BY year, month)
SELECT a.year, a.month, a.dead_count, CAST(coalesce(b.dead_count, 0) AS BIGINT) AS prev_count,
  CASE WHEN coalesce(b.dead_count, 0) <> 0 THEN 100.0 * (a.dead_count - b.dead_count) / b.dead_count END AS change_percent
FROM ym a LEFT JOIN ym b ON b.year = a.year - 1 AND b.month = a.month
