-- Each patient's beneficiary row with the greatest FILE_YEAR. (DuckDB)
WITH person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary),
latest AS (
  SELECT * FROM person QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY FILE_YEAR DESC) = 1)
SELECT patient_id, FILE_YEAR AS file_year, raw_birth_date, birth_date FROM latest
