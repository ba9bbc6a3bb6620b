-- Three-step attrition funnel (diagnosis 2009 / lovastatin in 12 months / age 65+), in DuckDB.
WITH claim AS (
  SELECT DESYNPUF_ID AS patient_id, CLM_FROM_DT AS raw_date,
         list_value(*COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$')) AS codes
  FROM inpatient_claims
  UNION ALL
  SELECT DESYNPUF_ID, CLM_FROM_DT, list_value(*COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$'))
  FROM outpatient_claims
  UNION ALL
  SELECT DESYNPUF_ID, CLM_FROM_DT, list_value(*COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[013]))$'))
  FROM carrier_claims),
indexed AS (
  SELECT patient_id,
         min(CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END) AS index_date
  FROM claim
  WHERE starts_with(raw_date, '2009') AND len(list_filter(codes, lambda c: starts_with(c, '250'))) > 0
  GROUP BY patient_id),
fill AS (
  SELECT DESYNPUF_ID AS patient_id,
         CASE WHEN regexp_full_match(SRVC_DT, '[0-9]{8}') THEN try_strptime(SRVC_DT, '%Y%m%d')::DATE END AS fill_date
  FROM drug_events
  WHERE PROD_SRVC_ID IN (SELECT code FROM ndc_lists WHERE list_name = 'lovastatin')),
exposed AS (
  SELECT * FROM indexed i WHERE EXISTS (
    SELECT 1 FROM fill f
    WHERE f.patient_id = i.patient_id AND f.fill_date > i.index_date
      AND f.fill_date < CAST(i.index_date + INTERVAL 12 MONTH AS DATE))),
person AS (
  SELECT DESYNPUF_ID AS patient_id,
         CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date
  FROM beneficiary_summary),
aged AS (
  SELECT DISTINCT e.patient_id FROM exposed e JOIN person p ON p.patient_id = e.patient_id
  WHERE (CAST(strftime(e.index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(p.birth_date, '%Y%m%d') AS INTEGER)) // 10000 >= 65)
SELECT 1 AS step, 'diagnosis' AS criterion, count(*) AS patients FROM indexed
UNION ALL SELECT 2, 'exposure', count(*) FROM exposed
UNION ALL SELECT 3, 'age', count(*) FROM aged
ORDER BY step
