-- Circumstances that at least one percent of all deaths share, against chance (DuckDB).
WITH deaths AS (
  SELECT f.sex, CAST(floor(f.age / 10) * 10 AS BIGINT) AS age_band, f.risk_helmet, f.risk_safetybelt, f.cause,
    f.vehicle_merge_final, f.location.province AS province,
    CASE WHEN d.day IS NOT NULL THEN dayofweek(d.day) IN (0, 6) END AS is_weekend,
    CASE WHEN t.minute IS NULL THEN NULL
         WHEN t.minute // 60 BETWEEN 6 AND 11 THEN 'Morning'
         WHEN t.minute // 60 BETWEEN 12 AND 16 THEN 'Afternoon'
         WHEN t.minute // 60 BETWEEN 17 AND 20 THEN 'Evening'
         ELSE 'Night' END AS time_of_day_period
  FROM fact_accidents f
  LEFT JOIN (SELECT CAST(unnest(generate_series(DATE '2008-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS day) d
    ON f.dead_date_final = CAST(strftime(d.day, '%Y%m%d') AS BIGINT)
  LEFT JOIN (SELECT unnest(generate_series(0, 1439)) AS minute) t
    ON CASE WHEN regexp_full_match(f.time_rec, '[0-9]+')
         THEN TRY_CAST(f.time_rec AS BIGINT) // CASE WHEN length(f.time_rec) IN (5, 6) THEN 100 ELSE 1 END
       END = t.minute // 60 * 100 + t.minute % 60
),
total AS (SELECT count(*) AS n FROM deaths),
shared AS (
  SELECT *, count(*) AS dead_count,
    (1 - GROUPING(sex))
    + (1 - GROUPING(age_band))
    + (1 - GROUPING(risk_helmet))
    + (1 - GROUPING(risk_safetybelt))
    + (1 - GROUPING(cause))
    + (1 - GROUPING(vehicle_merge_final))
    + (1 - GROUPING(province))
    + (1 - GROUPING(is_weekend))
    + (1 - GROUPING(time_of_day_period)) AS size
  FROM deaths
  GROUP BY CUBE (sex, age_band, risk_helmet, risk_safetybelt, cause, vehicle_merge_final, province, is_weekend, time_of_day_period)
  HAVING 100 * count(*) >= (SELECT n FROM total)
    AND (GROUPING(sex) = 1 OR sex IS NOT NULL)
    AND (GROUPING(age_band) = 1 OR age_band IS NOT NULL)
    AND (GROUPING(risk_helmet) = 1 OR risk_helmet IS NOT NULL)
    AND (GROUPING(risk_safetybelt) = 1 OR risk_safetybelt IS NOT NULL)
    AND (GROUPING(cause) = 1 OR cause IS NOT NULL)
    AND (GROUPING(vehicle_merge_final) = 1 OR vehicle_merge_final IS NOT NULL)
    AND (GROUPING(province) = 1 OR province IS NOT NULL)
    AND (GROUPING(is_weekend) = 1 OR is_weekend IS NOT NULL)
    AND (GROUPING(time_of_day_period) = 1 OR time_of_day_period IS NOT NULL)
)
SELECT p.sex, p.age_band, p.risk_helmet, p.risk_safetybelt, p.cause, p.vehicle_merge_final, p.province, p.is_weekend, p.time_of_day_period, p.dead_count,
  p.dead_count / (any_value(total.n) * product(s.dead_count / total.n)) AS ratio
FROM shared p, total, shared s
WHERE p.size >= 2 AND s.size = 1
  AND (p.sex = s.sex OR p.age_band = s.age_band OR p.risk_helmet = s.risk_helmet OR p.risk_safetybelt = s.risk_safetybelt OR p.cause = s.cause OR p.vehicle_merge_final = s.vehicle_merge_final OR p.province = s.province OR p.is_weekend = s.is_weekend OR p.time_of_day_period = s.time_of_day_period)
GROUP BY p.sex, p.age_band, p.risk_helmet, p.risk_safetybelt, p.cause, p.vehicle_merge_final, p.province, p.is_weekend, p.time_of_day_period, p.dead_count
