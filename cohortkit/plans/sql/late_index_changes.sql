-- Patients whose index date is added or moved by claims arriving on or after 2010-03-01. (DuckDB)
WITH claim AS (
  SELECT 'inpatient' AS source, DESYNPUF_ID AS patient_id, CLM_ID, CLM_FROM_DT AS raw_date, LOAD_TS,
         list_value(*COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$')) AS codes
  FROM inpatient_claims
  UNION ALL
  SELECT 'outpatient', DESYNPUF_ID, CLM_ID, CLM_FROM_DT, LOAD_TS, list_value(*COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$'))
  FROM outpatient_claims
  UNION ALL
  SELECT 'carrier', DESYNPUF_ID, CLM_ID, CLM_FROM_DT, LOAD_TS, list_value(*COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[013]))$'))
  FROM carrier_claims),
qualifying AS (
  SELECT *, CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END AS event_date
  FROM claim
  WHERE starts_with(raw_date, '2009') AND len(list_filter(codes, lambda c: starts_with(c, '250'))) > 0),
per AS (
  SELECT patient_id, bool_or(LOAD_TS < TIMESTAMP '2010-03-01 00:00:00') AS known,
         min(event_date) FILTER (WHERE LOAD_TS < TIMESTAMP '2010-03-01 00:00:00') AS index_date_known,
         min(event_date) AS index_date_final
  FROM qualifying GROUP BY patient_id)
SELECT patient_id, CASE WHEN known THEN 'moved' ELSE 'added' END AS change,
       CASE WHEN known THEN index_date_known END AS index_date_known, index_date_final
FROM per WHERE NOT known OR index_date_known IS DISTINCT FROM index_date_final
