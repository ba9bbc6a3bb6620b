-- Every distinct raw date text with its parse, ISO text and number of cells. (DuckDB)
WITH raw AS (
  SELECT unnest([CLM_FROM_DT, CLM_THRU_DT, CLM_ADMSN_DT]) AS raw_date FROM inpatient_claims
  UNION ALL SELECT unnest([CLM_FROM_DT, CLM_THRU_DT]) FROM outpatient_claims
  UNION ALL SELECT unnest([CLM_FROM_DT, CLM_THRU_DT]) FROM carrier_claims
  UNION ALL SELECT SRVC_DT FROM drug_events
  UNION ALL SELECT unnest([BENE_BIRTH_DT, BENE_DEATH_DT]) FROM beneficiary_summary)
SELECT raw_date, CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END AS parsed_date, strftime(CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END, '%Y-%m-%d') AS iso_text, count(*) AS occurrences
FROM raw WHERE raw_date IS NOT NULL GROUP BY raw_date
