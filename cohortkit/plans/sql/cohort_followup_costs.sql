-- Sums over the first arrival of every claim segment and fill. (DuckDB)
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
indexed AS (
  SELECT patient_id, min(event_date) AS index_date FROM qualifying GROUP BY patient_id),
fill AS (
  SELECT PDE_ID, DESYNPUF_ID AS patient_id, CASE WHEN regexp_full_match(SRVC_DT, '[0-9]{8}') THEN try_strptime(SRVC_DT, '%Y%m%d')::DATE END AS fill_date, PROD_SRVC_ID AS code
  FROM drug_events
  WHERE PROD_SRVC_ID IN (SELECT code FROM ndc_lists WHERE list_name = 'lovastatin')),
person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary),
first AS (
  SELECT i.patient_id, min(f.fill_date) AS first_fill_date
  FROM indexed i JOIN fill f ON f.patient_id = i.patient_id
  WHERE f.fill_date > i.index_date AND f.fill_date < CAST(i.index_date + INTERVAL 12 MONTH AS DATE)
  GROUP BY i.patient_id),
birth AS (SELECT patient_id, min(birth_date) AS birth_date FROM person GROUP BY patient_id),
flags AS (
  SELECT i.patient_id, i.index_date, f.first_fill_date, f.first_fill_date IS NOT NULL AS exposed, b.birth_date,
         CAST(((CAST(strftime(i.index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(b.birth_date, '%Y%m%d') AS INTEGER)) // 10000) AS INTEGER) AS age_years
  FROM indexed i LEFT JOIN first f ON f.patient_id = i.patient_id LEFT JOIN birth b ON b.patient_id = i.patient_id),
cohort AS (SELECT *, exposed AND coalesce(age_years >= 65, false) AS aged FROM flags WHERE patient_id IS NOT NULL AND index_date IS NOT NULL),
sex AS (SELECT patient_id, arg_max(BENE_SEX_IDENT_CD, FILE_YEAR) AS sex_code FROM person GROUP BY patient_id),
death AS (
  SELECT DESYNPUF_ID AS patient_id, min(CASE WHEN regexp_full_match(BENE_DEATH_DT, '[0-9]{8}') THEN try_strptime(BENE_DEATH_DT, '%Y%m%d')::DATE END) AS death_date
  FROM beneficiary_summary GROUP BY ALL),
paid AS (
  SELECT 'inpatient' AS kind, DESYNPUF_ID AS patient_id, CLM_FROM_DT AS raw_date, CLM_PMT_AMT AS amount FROM inpatient_claims
  QUALIFY row_number() OVER (PARTITION BY CLM_ID, SEGMENT ORDER BY LOAD_TS, DESYNPUF_ID NULLS LAST, CLM_FROM_DT NULLS LAST) = 1
  UNION ALL
  SELECT 'outpatient', DESYNPUF_ID, CLM_FROM_DT, CLM_PMT_AMT FROM outpatient_claims
  QUALIFY row_number() OVER (PARTITION BY CLM_ID, SEGMENT ORDER BY LOAD_TS, DESYNPUF_ID NULLS LAST, CLM_FROM_DT NULLS LAST) = 1
  UNION ALL
  SELECT 'carrier', DESYNPUF_ID, CLM_FROM_DT, LINE_NCH_PMT_AMT FROM carrier_claims
  QUALIFY row_number() OVER (PARTITION BY CLM_ID ORDER BY LOAD_TS, DESYNPUF_ID NULLS LAST, CLM_FROM_DT NULLS LAST) = 1
  UNION ALL
  SELECT 'drug', DESYNPUF_ID, SRVC_DT, TOT_RX_CST_AMT FROM drug_events
  QUALIFY row_number() OVER (PARTITION BY PDE_ID ORDER BY LOAD_TS, DESYNPUF_ID NULLS LAST, SRVC_DT NULLS LAST) = 1),
dated AS (SELECT *, CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END AS day FROM paid)
SELECT c.patient_id, c.index_date, coalesce(round(sum(amount) FILTER (kind = 'inpatient'), 6), 0) AS inpatient_paid, coalesce(round(sum(amount) FILTER (kind = 'outpatient'), 6), 0) AS outpatient_paid,
       coalesce(round(sum(amount) FILTER (kind = 'carrier'), 6), 0) AS carrier_paid, coalesce(round(sum(amount) FILTER (kind = 'drug'), 6), 0) AS drug_cost, coalesce(round(sum(amount), 6), 0) AS total_cost
FROM (FROM cohort WHERE aged) c LEFT JOIN dated d
  ON d.patient_id = c.patient_id AND d.day > c.index_date AND d.day < CAST(c.index_date + INTERVAL 12 MONTH AS DATE)
GROUP BY ALL
