-- Helmet and seat-belt flag counts per vehicle type (DuckDB).
SELECT vehicle_merge_final, CAST(count(*) AS BIGINT) AS dead_count,
  CAST(count(*) FILTER (WHERE risk_helmet) AS BIGINT) AS helmet_true,
  CAST(count(*) FILTER (WHERE NOT risk_helmet) AS BIGINT) AS helmet_false,
  CAST(count(*) FILTER (WHERE risk_helmet IS NULL) AS BIGINT) AS helmet_null,
  CAST(count(*) FILTER (WHERE risk_safetybelt) AS BIGINT) AS belt_true,
  CAST(count(*) FILTER (WHERE NOT risk_safetybelt) AS BIGINT) AS belt_false,
  CAST(count(*) FILTER (WHERE risk_safetybelt IS NULL) AS BIGINT) AS belt_null
FROM fact_accidents GROUP BY 1
