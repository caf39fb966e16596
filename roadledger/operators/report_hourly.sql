-- Deaths per hour of day and day period (DuckDB).
WITH dim_time AS (
  SELECT
    CAST((m // 60) * 100 + m % 60 AS BIGINT) AS time_key,
    CAST(m // 60 AS BIGINT) AS hour_24,
    CASE WHEN m // 60 BETWEEN 6 AND 11 THEN 'Morning'
         WHEN m // 60 BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN m // 60 BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_of_day_period
  FROM (SELECT unnest(generate_series(0, 1439)) AS m)
),
timed AS (
  SELECT t.*, f.dead_date_final FROM fact_accidents f JOIN dim_time t ON (CASE WHEN regexp_full_match(time_rec, '[0-9]+')
       THEN CASE WHEN length(time_rec) IN (5, 6) THEN TRY_CAST(time_rec AS BIGINT) // 100 ELSE TRY_CAST(time_rec AS BIGINT) END
  END) = t.time_key
)
SELECT hour_24, time_of_day_period, CAST(count(*) AS BIGINT) AS dead_count FROM timed GROUP BY hour_24, time_of_day_period
