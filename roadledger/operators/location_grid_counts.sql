-- Deaths per 0.1-degree map cell (DuckDB).
SELECT CAST(floor(location.latitude * 10) AS BIGINT) AS lat_cell, CAST(floor(location.longitude * 10) AS BIGINT) AS lon_cell,
  CAST(count(*) AS BIGINT) AS dead_count
FROM fact_accidents WHERE location.latitude IS NOT NULL AND location.longitude IS NOT NULL GROUP BY 1, 2
