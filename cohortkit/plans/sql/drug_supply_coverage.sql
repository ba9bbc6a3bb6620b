-- Window days of exposed patients with lovastatin supply at hand, day by day. (DuckDB)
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
day AS (
  SELECT patient_id, index_date, unnest(generate_series(index_date + INTERVAL 1 DAY, index_date + INTERVAL 12 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d
  FROM exposed),
supply AS (
  SELECT f.patient_id, f.fill_date, e.DAYS_SUPLY_NUM AS days
  FROM fill f JOIN drug_events e ON e.PDE_ID = f.PDE_ID AND e.DESYNPUF_ID = f.patient_id AND e.PROD_SRVC_ID = f.code
    AND strftime(f.fill_date, '%Y%m%d') = e.SRVC_DT),
flagged AS (
  SELECT patient_id, index_date, EXISTS (
    SELECT 1 FROM supply s WHERE s.patient_id = day.patient_id AND s.fill_date <= d AND d < s.fill_date + s.days::INTEGER) AS covered
  FROM day)
SELECT patient_id, index_date, count(*) FILTER (covered)::INTEGER AS covered_days, count(*) FILTER (covered) / count(*) AS coverage
FROM flagged GROUP BY ALL
