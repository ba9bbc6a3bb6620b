-- Distinct patients with a qualifying 2009 diabetes claim. (DuckDB)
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
  WHERE starts_with(raw_date, '2009') AND len(list_filter(codes, lambda c: starts_with(c, '250'))) > 0)
SELECT DISTINCT patient_id FROM qualifying
