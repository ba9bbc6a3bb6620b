-- Events, distinct patients (null id counted once) and first date per matching code text. (DuckDB)
WITH event AS (
  SELECT patient_id, CASE WHEN regexp_full_match(raw_date, '[0-9]{8}') THEN try_strptime(raw_date, '%Y%m%d')::DATE END AS event_date, source, slot, code, CLM_ID FROM (
    SELECT DESYNPUF_ID AS patient_id, CLM_FROM_DT AS raw_date, 'inpatient' AS source, slot, code, CLM_ID
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, CLM_ID, COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') FROM inpatient_claims)
          ON COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') INTO NAME slot VALUE code)
    UNION ALL
    SELECT DESYNPUF_ID, CLM_FROM_DT, 'outpatient', slot, code, CLM_ID
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, CLM_ID, COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') FROM outpatient_claims)
          ON COLUMNS('^(ADMTNG_ICD9_DGNS_CD|ICD9_DGNS_CD_([1-9]|10))$') INTO NAME slot VALUE code)
    UNION ALL
    SELECT DESYNPUF_ID, CLM_FROM_DT, 'carrier', slot, code, CLM_ID
    FROM (UNPIVOT (SELECT DESYNPUF_ID, CLM_FROM_DT, CLM_ID, COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[013]))$') FROM carrier_claims)
          ON COLUMNS('^(ICD9_DGNS_CD_[1-8]|LINE_ICD9_DGNS_CD_([1-9]|1[013]))$') INTO NAME slot VALUE code))
  WHERE starts_with(raw_date, '2009') AND starts_with(code, '250'))
SELECT code, count(*) AS events,
       count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients,
       min(event_date) AS first_event_date
FROM event GROUP BY code
