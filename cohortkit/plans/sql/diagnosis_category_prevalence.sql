-- Claim rows and distinct patients per claim year and three-character category over all slots. (DuckDB)
WITH cell AS (
    SELECT DESYNPUF_ID AS patient_id, CLM_FROM_DT AS raw_date, 'inpatient' AS source, slot, code, rid
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, row_number() OVER () AS rid, COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') FROM inpatient_claims)
          ON COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') INTO NAME slot VALUE code)
    UNION ALL
    SELECT DESYNPUF_ID, CLM_FROM_DT, 'outpatient', slot, code, rid
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, row_number() OVER () AS rid, COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') FROM outpatient_claims)
          ON COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') INTO NAME slot VALUE code)
    UNION ALL
    SELECT DESYNPUF_ID, CLM_FROM_DT, 'carrier', slot, code, rid
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, row_number() OVER () AS rid, COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[0-3]))$') FROM carrier_claims)
          ON COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[0-3]))$') INTO NAME slot VALUE code)),
cat AS (
  SELECT DISTINCT source, rid, patient_id, year(CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END) AS claim_year, substr(code, 1, 3) AS category
  FROM cell WHERE CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END IS NOT NULL)
SELECT CAST(claim_year AS INTEGER) AS claim_year, category, count(*) AS claims, count(DISTINCT patient_id) AS patients
FROM cat GROUP BY claim_year, category
