-- The funnel for study years 2008, 2009 and 2010, zero counts included. (DuckDB)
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
years AS (SELECT unnest([2008, 2009, 2010]) AS study_year),
indexed AS (
  SELECT y.study_year, c.patient_id, min(CASE WHEN regexp_full_match(c.raw_date, '[0-9]{8}') THEN try_strptime(c.raw_date, '%Y%m%d')::DATE END) AS index_date
  FROM claim c JOIN years y ON starts_with(c.raw_date, CAST(y.study_year AS VARCHAR))
  WHERE len(list_filter(c.codes, lambda x: starts_with(x, '250'))) > 0
  GROUP BY y.study_year, c.patient_id),
fill AS (
  SELECT PDE_ID, DESYNPUF_ID AS patient_id, CASE WHEN regexp_full_match(SRVC_DT, '[0-9]{8}') THEN try_strptime(SRVC_DT, '%Y%m%d')::DATE END AS fill_date, PROD_SRVC_ID AS code
  FROM drug_events
  WHERE PROD_SRVC_ID IN (SELECT code FROM ndc_lists WHERE list_name = 'lovastatin')),
exposed AS (
  SELECT i.* FROM indexed i WHERE EXISTS (
    SELECT 1 FROM fill f WHERE f.patient_id = i.patient_id AND f.fill_date > i.index_date
      AND f.fill_date < CAST(i.index_date + INTERVAL 12 MONTH AS DATE))),
person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary),
aged AS (
  SELECT e.* FROM exposed e WHERE EXISTS (
    SELECT 1 FROM person p WHERE p.patient_id = e.patient_id AND ((CAST(strftime(e.index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(p.birth_date, '%Y%m%d') AS INTEGER)) // 10000) >= 65)),
counts AS (
  SELECT study_year, 1 AS step, count(*) AS n FROM indexed GROUP BY study_year
  UNION ALL SELECT study_year, 2, count(*) FROM exposed GROUP BY study_year
  UNION ALL SELECT study_year, 3, count(*) FROM aged GROUP BY study_year)
SELECT y.study_year, s.step, s.criterion, coalesce(c.n, 0) AS patients
FROM years y CROSS JOIN (VALUES (1, 'diagnosis'), (2, 'exposure'), (3, 'age')) s(step, criterion)
LEFT JOIN counts c ON c.study_year = y.study_year AND c.step = s.step
