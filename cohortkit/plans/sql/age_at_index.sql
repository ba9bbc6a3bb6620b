-- Exposed patients with each distinct raw birth date and both ages on the index date. (DuckDB)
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
exposed AS (
  SELECT i.patient_id, i.index_date FROM indexed i WHERE EXISTS (
    SELECT 1 FROM fill f
    WHERE f.patient_id = i.patient_id AND f.fill_date > i.index_date
      AND f.fill_date < CAST(i.index_date + INTERVAL 12 MONTH AS DATE))),
person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary)
SELECT DISTINCT e.patient_id, e.index_date, p.raw_birth_date, p.birth_date,
       CAST(((CAST(strftime(e.index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(p.birth_date, '%Y%m%d') AS INTEGER)) // 10000) AS INTEGER) AS age_years,
       (date_diff('day', p.birth_date, e.index_date) / 365) AS age_days365
FROM exposed e JOIN person p ON p.patient_id = e.patient_id
