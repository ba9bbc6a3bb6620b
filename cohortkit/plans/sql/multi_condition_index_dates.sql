-- Index dates for five chronic conditions by code prefix in 2009 claims. (DuckDB)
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
conditions AS (SELECT * FROM (VALUES ('diabetes', '250'), ('hypertension', '401'), ('hyperlipidemia', '272'),
                         ('heart_failure', '428'), ('kidney_disease', '585')) t(condition, prefix))
SELECT k.condition, c.patient_id, min(CASE WHEN regexp_full_match(c.raw_date, '[0-9]{8}') THEN try_strptime(c.raw_date, '%Y%m%d')::DATE END) AS index_date
FROM claim c JOIN conditions k ON len(list_filter(c.codes, lambda x: starts_with(x, k.prefix))) > 0
WHERE starts_with(c.raw_date, '2009')
GROUP BY k.condition, c.patient_id
