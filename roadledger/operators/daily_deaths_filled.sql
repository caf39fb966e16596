-- Deaths per day over the matched span, zero-filled (DuckDB).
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
per_day AS (SELECT date_key, count(*) AS n FROM dated GROUP BY date_key),
span AS (SELECT min(date_key) AS lo, max(date_key) AS hi FROM per_day)
SELECT d.date_key, CAST(coalesce(p.n, 0) AS BIGINT) AS dead_count
FROM dim_date d JOIN span s ON d.date_key BETWEEN s.lo AND s.hi
LEFT JOIN per_day p ON p.date_key = d.date_key
