-- Present raw values that a cleaning rule turns into NULL, per column (DuckDB).
WITH failing AS (
  SELECT 'dead_conso_id' AS column_name, dead_conso_id AS raw_value FROM death_records
  WHERE dead_conso_id IS NOT NULL AND dead_conso_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(dead_conso_id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(dead_conso_id) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'dead_year' AS column_name, dead_year AS raw_value FROM death_records
  WHERE dead_year IS NOT NULL AND dead_year NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(dead_year, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(dead_year) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'age' AS column_name, age AS raw_value FROM death_records
  WHERE age IS NOT NULL AND age NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(age, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) END) IS NULL
  UNION ALL
  SELECT 'risk_helmet' AS column_name, risk_helmet AS raw_value FROM death_records
  WHERE risk_helmet IS NOT NULL AND risk_helmet NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE CASE WHEN regexp_full_match(risk_helmet, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(risk_helmet) AS DOUBLE)) AS INTEGER) END WHEN 1 THEN TRUE WHEN 2 THEN FALSE END) IS NULL
  UNION ALL
  SELECT 'risk_safety_belt' AS column_name, risk_safety_belt AS raw_value FROM death_records
  WHERE risk_safety_belt IS NOT NULL AND risk_safety_belt NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE CASE WHEN regexp_full_match(risk_safety_belt, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(risk_safety_belt) AS DOUBLE)) AS INTEGER) END WHEN 1 THEN TRUE WHEN 2 THEN FALSE END) IS NULL
  UNION ALL
  SELECT 'dead_date_final' AS column_name, dead_date_final AS raw_value FROM death_records
  WHERE dead_date_final IS NOT NULL AND dead_date_final NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER), CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INTEGER), CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INTEGER)) AS DATE) END) IS NULL
  UNION ALL
  SELECT 'date_rec' AS column_name, date_rec AS raw_value FROM death_records
  WHERE date_rec IS NOT NULL AND date_rec NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})') AND CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER) > 543 THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER) - 543, CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INTEGER), CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INTEGER)) AS DATE) END) IS NULL
  UNION ALL
  SELECT 'time_rec' AS column_name, time_rec AS raw_value FROM death_records
  WHERE time_rec IS NOT NULL AND time_rec NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (replace(string_split(time_rec, ' ')[2], ':', '')) IS NULL
  UNION ALL
  SELECT 'acc_la' AS column_name, acc_la AS raw_value FROM death_records
  WHERE acc_la IS NOT NULL AND acc_la NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(acc_la, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(acc_la) AS DOUBLE) END) IS NULL
  UNION ALL
  SELECT 'acclong' AS column_name, acclong AS raw_value FROM death_records
  WHERE acclong IS NOT NULL AND acclong NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND (CASE WHEN regexp_full_match(acclong, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(acclong) AS DOUBLE) END) IS NULL
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS row_count
FROM failing GROUP BY 1, 2
