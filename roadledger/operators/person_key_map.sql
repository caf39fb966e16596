-- Raw person ids that parse as 32-bit integers, their fact keys and spellings (DuckDB).
WITH ids AS (
  SELECT dead_conso_id AS spelling,
    CASE WHEN regexp_full_match(CASE WHEN dead_conso_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dead_conso_id END, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(trim(CASE WHEN dead_conso_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE dead_conso_id END) AS DOUBLE)) AS INTEGER) END AS person_id
  FROM death_records
)
SELECT CAST(person_id AS BIGINT) AS person_id,
  md5(unhex(printf('%08x', CAST(person_id AS BIGINT) & 4294967295))) AS dead_id,
  CAST(count(DISTINCT spelling) AS BIGINT) AS raw_spellings
FROM ids WHERE person_id IS NOT NULL
GROUP BY person_id
