-- Deaths and admissions of cases and controls, person by person. (DuckDB)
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
known AS (SELECT * FROM cohort JOIN sex USING (patient_id) LEFT JOIN death USING (patient_id) WHERE birth_date IS NOT NULL),
pair AS (
  SELECT c.patient_id, c.first_fill_date AS case_date, o.patient_id AS control_id, abs(o.birth_date - c.birth_date) AS days_apart
  FROM known c JOIN known o ON o.sex_code = c.sex_code AND o.patient_id <> c.patient_id
  WHERE c.exposed AND (c.death_date IS NULL OR c.death_date > c.first_fill_date)
    AND (o.death_date IS NULL OR o.death_date > c.first_fill_date)
    AND c.first_fill_date > o.index_date AND c.first_fill_date < CAST(o.index_date + INTERVAL 12 MONTH AS DATE)
    AND (o.first_fill_date IS NULL OR o.first_fill_date > c.first_fill_date)),
control AS (SELECT patient_id, case_date, row_number() OVER (PARTITION BY patient_id ORDER BY days_apart, encode(control_id)) AS control_rank, control_id, days_apart,
       count(*) OVER (PARTITION BY patient_id) AS at_risk
FROM pair QUALIFY control_rank <= 4),
people AS (
  SELECT DISTINCT 'started' AS "group", patient_id, case_date FROM control
  UNION ALL SELECT 'control', control_id, case_date FROM control),
outcome AS (
  SELECT p."group", p.case_date, d.death_date, o.outcome,
         CASE o.outcome WHEN 'death' THEN d.death_date ELSE (
           SELECT min(day) FROM (SELECT DESYNPUF_ID, CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{8}') THEN try_strptime(CLM_FROM_DT, '%Y%m%d')::DATE END AS day FROM inpatient_claims) i WHERE i.DESYNPUF_ID = p.patient_id AND i.day > p.case_date) END AS reached
  FROM people p LEFT JOIN death d USING (patient_id), (VALUES ('death'), ('hospital')) o(outcome)),
ended AS (SELECT *, least(reached, death_date, CAST(case_date + INTERVAL 12 MONTH AS DATE), DATE '2010-12-31') AS stop FROM outcome)
SELECT g."group", o.outcome, count(stop) AS persons, count(*) FILTER (reached = stop) AS events, CAST(coalesce(sum(stop - case_date), 0) AS BIGINT) AS person_days,
       events * 365 / nullif(person_days, 0) AS yearly_rate
FROM (VALUES ('started'), ('control')) g("group"), (VALUES ('death'), ('hospital')) o(outcome)
LEFT JOIN ended e ON e."group" = g."group" AND e.outcome = o.outcome
GROUP BY ALL
