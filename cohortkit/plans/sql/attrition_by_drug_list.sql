-- The funnel once per drug list, zero counts included. (DuckDB)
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
lfill AS (
  SELECT DISTINCT n.list_name, d.DESYNPUF_ID AS patient_id, CASE WHEN regexp_full_match(d.SRVC_DT, '[0-9]{8}') THEN try_strptime(d.SRVC_DT, '%Y%m%d')::DATE END AS fill_date
  FROM drug_events d JOIN ndc_lists n ON d.PROD_SRVC_ID = n.code),
lists AS (SELECT DISTINCT list_name FROM ndc_lists),
exposed AS (
  SELECT DISTINCT f.list_name, i.patient_id, i.index_date FROM indexed i JOIN lfill f ON f.patient_id = i.patient_id
  WHERE f.fill_date > i.index_date AND f.fill_date < CAST(i.index_date + INTERVAL 12 MONTH AS DATE)),
person AS (
  SELECT DESYNPUF_ID AS patient_id, FILE_YEAR, BENE_BIRTH_DT AS raw_birth_date, CASE WHEN regexp_full_match(BENE_BIRTH_DT, '[0-9]{8}') THEN try_strptime(BENE_BIRTH_DT, '%Y%m%d')::DATE END AS birth_date,
         BENE_SEX_IDENT_CD, BENE_RACE_CD
  FROM beneficiary_summary),
aged AS (
  SELECT e.* FROM exposed e WHERE EXISTS (
    SELECT 1 FROM person p WHERE p.patient_id = e.patient_id AND ((CAST(strftime(e.index_date, '%Y%m%d') AS INTEGER) - CAST(strftime(p.birth_date, '%Y%m%d') AS INTEGER)) // 10000) >= 65)),
counts AS (
  SELECT l.list_name, 1 AS step, (SELECT count(*) FROM indexed) AS n FROM lists l
  UNION ALL SELECT list_name, 2, count(*) FROM exposed GROUP BY list_name
  UNION ALL SELECT list_name, 3, count(*) FROM aged GROUP BY list_name)
SELECT l.list_name, s.step, s.criterion, coalesce(c.n, 0) AS patients
FROM lists l CROSS JOIN (VALUES (1, 'diagnosis'), (2, 'exposure'), (3, 'age')) s(step, criterion)
LEFT JOIN counts c ON c.list_name = l.list_name AND c.step = s.step
