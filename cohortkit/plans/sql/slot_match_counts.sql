-- Matching claim rows and distinct patients per source and diagnosis column, all 43 columns. (DuckDB)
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
catalog AS (
  SELECT DISTINCT source, slot, NOT (source = 'carrier' AND slot = 'LINE_ICD9_DGNS_CD_12') AS read FROM (
    SELECT 'inpatient' AS source, unnest(['ADMTNG_ICD9_DGNS_CD', 'ICD9_DGNS_CD_1', 'ICD9_DGNS_CD_2', 'ICD9_DGNS_CD_3', 'ICD9_DGNS_CD_4', 'ICD9_DGNS_CD_5', 'ICD9_DGNS_CD_6', 'ICD9_DGNS_CD_7', 'ICD9_DGNS_CD_8', 'ICD9_DGNS_CD_9', 'ICD9_DGNS_CD_10']) AS slot
    UNION ALL SELECT 'outpatient', unnest(['ADMTNG_ICD9_DGNS_CD', 'ICD9_DGNS_CD_1', 'ICD9_DGNS_CD_2', 'ICD9_DGNS_CD_3', 'ICD9_DGNS_CD_4', 'ICD9_DGNS_CD_5', 'ICD9_DGNS_CD_6', 'ICD9_DGNS_CD_7', 'ICD9_DGNS_CD_8', 'ICD9_DGNS_CD_9', 'ICD9_DGNS_CD_10'])
    UNION ALL SELECT 'carrier', 'ICD9_DGNS_CD_' || range FROM range(1, 9)
    UNION ALL SELECT 'carrier', 'LINE_ICD9_DGNS_CD_' || range FROM range(1, 14))),
hits AS (
  SELECT source, slot, count(*) AS events, count(DISTINCT patient_id) AS patients FROM cell
  WHERE starts_with(raw_date, '2009') AND starts_with(code, '250') GROUP BY source, slot)
SELECT c.source, c.slot, c.read, coalesce(h.events, 0) AS events, coalesce(h.patients, 0) AS patients
FROM catalog c LEFT JOIN hits h ON h.source = c.source AND h.slot = c.slot
