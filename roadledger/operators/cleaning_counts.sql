-- Rows read, kept and written per batch year, and value counts over written rows (DuckDB).
WITH present AS (
  SELECT
    CASE WHEN dead_conso_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dead_conso_id END AS dead_conso_id,
    CASE WHEN dead_year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dead_year END AS dead_year,
    CASE WHEN age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE age END AS age,
    CASE WHEN sex IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sex END AS sex,
    CASE WHEN risk_helmet IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE risk_helmet END AS risk_helmet,
    CASE WHEN risk_safety_belt IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE risk_safety_belt END AS risk_safety_belt,
    CASE WHEN dead_date_final IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dead_date_final END AS dead_date_final,
    CASE WHEN date_rec IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE date_rec END AS date_rec,
    CASE WHEN time_rec IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE time_rec END AS time_rec,
    CASE WHEN acc_sub_dist IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE acc_sub_dist END AS acc_sub_dist,
    CASE WHEN acc_dist IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE acc_dist END AS acc_dist,
    CASE WHEN death_province IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE death_province END AS death_province,
    CASE WHEN acc_la IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE acc_la END AS acc_la,
    CASE WHEN acclong IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE acclong END AS acclong,
    CASE WHEN ncause IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ncause END AS ncause,
    CASE WHEN vehicle_merge_final IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_merge_final END AS vehicle_merge_final,
    year_be, file_id, landed_at
  FROM death_records
),
typed AS (
  SELECT
    year_be, file_id, landed_at,
    CASE WHEN regexp_full_match(dead_conso_id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(dead_conso_id) AS DOUBLE)) AS INTEGER) END AS person_id,
    CAST(CASE WHEN regexp_full_match(dead_year, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(dead_year) AS DOUBLE)) AS INTEGER) END AS BIGINT) AS dead_year,
    CAST(CASE WHEN regexp_full_match(age, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) END AS BIGINT) AS age,
    sex,
    CASE CASE WHEN regexp_full_match(risk_helmet, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(risk_helmet) AS DOUBLE)) AS INTEGER) END WHEN 1 THEN TRUE WHEN 2 THEN FALSE END AS risk_helmet,
    CASE CASE WHEN regexp_full_match(risk_safety_belt, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(risk_safety_belt) AS DOUBLE)) AS INTEGER) END WHEN 1 THEN TRUE WHEN 2 THEN FALSE END AS risk_safetybelt,
    CASE WHEN regexp_full_match(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER), CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INTEGER), CAST(regexp_extract(dead_date_final, '(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INTEGER)) AS DATE) END AS death_date,
    CASE WHEN regexp_full_match(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})') AND CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER) > 543 THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INTEGER) - 543, CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INTEGER), CAST(regexp_extract(date_rec, '(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INTEGER)) AS DATE) END AS rec_date,
    replace(string_split(time_rec, ' ')[2], ':', '') AS time_rec,
    ncause AS cause,
    vehicle_merge_final,
    acc_sub_dist AS sub_district, acc_dist AS district, death_province AS province,
    CASE WHEN regexp_full_match(acc_la, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(acc_la) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(acclong, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(acclong) AS DOUBLE) END AS longitude
  FROM present
),
fact AS (
  SELECT
    year_be,
    CASE WHEN person_id IS NOT NULL THEN md5(unhex(printf('%08x', CAST(person_id AS BIGINT) & 4294967295))) END AS dead_id,
    dead_year, age, sex, risk_helmet, risk_safetybelt,
    CAST(year(death_date) * 10000 + month(death_date) * 100 + day(death_date) AS BIGINT) AS dead_date_final,
    CAST(year(rec_date) * 10000 + month(rec_date) * 100 + day(rec_date) AS BIGINT) AS date_rec,
    time_rec, cause, vehicle_merge_final,
    sub_district, district, province, latitude, longitude,
    coalesce(dead_year = year_be - 543 AND (age IS NULL OR age >= 0), FALSE) AS kept
  FROM typed
),
counts AS (
  SELECT year_be, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_rows
  FROM fact GROUP BY year_be
),
written AS (
  SELECT DISTINCT year_be, dead_id, dead_year, age, sex, risk_helmet, risk_safetybelt, dead_date_final, date_rec, time_rec, cause, vehicle_merge_final, sub_district, district, province, latitude, longitude
  FROM fact WHERE kept
),
wcounts AS (
  SELECT year_be,
    CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS age_null,
    CAST(count(*) FILTER (WHERE age > 120) AS BIGINT) AS age_over_120,
    CAST(count(*) FILTER (WHERE dead_date_final IS NULL) AS BIGINT) AS dead_date_null,
    CAST(count(*) FILTER (WHERE date_rec IS NULL) AS BIGINT) AS date_rec_null,
    CAST(count(*) FILTER (WHERE time_rec IS NULL) AS BIGINT) AS time_rec_null,
    CAST(count(*) FILTER (WHERE date_rec % 10000 = 229) AS BIGINT) AS date_rec_feb29
  FROM written GROUP BY year_be
)
SELECT c.year_be, raw_rows, kept_rows,
  coalesce(fact_rows, 0) AS fact_rows, coalesce(age_null, 0) AS age_null, coalesce(age_over_120, 0) AS age_over_120,
  coalesce(dead_date_null, 0) AS dead_date_null, coalesce(date_rec_null, 0) AS date_rec_null,
  coalesce(time_rec_null, 0) AS time_rec_null, coalesce(date_rec_feb29, 0) AS date_rec_feb29
FROM counts c LEFT JOIN wcounts w ON c.year_be = w.year_be
