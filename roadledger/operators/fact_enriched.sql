-- Fact rows with flattened location and calendar and clock attributes (DuckDB).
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
dim_time AS (
  SELECT
    CAST((m // 60) * 100 + m % 60 AS BIGINT) AS time_key,
    CAST(m // 60 AS BIGINT) AS hour_24,
    CASE WHEN m // 60 BETWEEN 6 AND 11 THEN 'Morning'
         WHEN m // 60 BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN m // 60 BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_of_day_period
  FROM (SELECT unnest(generate_series(0, 1439)) AS m)
)
SELECT f.dead_id, f.dead_year, f.age, f.sex, f.risk_helmet, f.risk_safetybelt, f.dead_date_final, f.date_rec, f.time_rec,
  f.cause, f.vehicle_merge_final,
  f.location.sub_district AS sub_district, f.location.district AS district, f.location.province AS province,
  f.location.latitude AS latitude, f.location.longitude AS longitude,
  d.year, d.month, d.day_of_month, d.day_of_week, d.is_weekend, d.week_of_year, t.hour_24, t.time_of_day_period
FROM fact_accidents f
LEFT JOIN dim_date d ON f.dead_date_final = d.date_key
LEFT JOIN dim_time t ON (CASE WHEN regexp_full_match(time_rec, '[0-9]+')
       THEN CASE WHEN length(time_rec) IN (5, 6) THEN TRY_CAST(time_rec AS BIGINT) // 100 ELSE TRY_CAST(time_rec AS BIGINT) END
  END) = t.time_key
