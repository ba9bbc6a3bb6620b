-- Patients with at least two distinct parsed birth dates across yearly rows. (DuckDB)
WITH person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary)
SELECT patient_id, min(birth_date) AS earliest_birth_date, max(birth_date) AS latest_birth_date,
       CAST(count(DISTINCT birth_date) AS INTEGER) AS distinct_dates, list_sort(list_distinct(list(FILE_YEAR))) AS file_years
FROM person GROUP BY patient_id HAVING count(DISTINCT birth_date) >= 2
