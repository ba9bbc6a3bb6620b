-- One row per claim segment from its earliest arrival (complete copies first on ties), with copies and last arrival. (DuckDB)
WITH c AS (
  SELECT 'inpatient' AS source, CLM_ID, SEGMENT, DESYNPUF_ID, CLM_FROM_DT, LOAD_TS FROM inpatient_claims
  UNION ALL SELECT 'outpatient', CLM_ID, SEGMENT, DESYNPUF_ID, CLM_FROM_DT, LOAD_TS FROM outpatient_claims
  UNION ALL SELECT 'carrier', CLM_ID, 1, DESYNPUF_ID, CLM_FROM_DT, LOAD_TS FROM carrier_claims),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, CLM_ID, SEGMENT
                               ORDER BY LOAD_TS, DESYNPUF_ID IS NULL, DESYNPUF_ID, CLM_FROM_DT IS NULL, CLM_FROM_DT) AS rn,
         count(*) OVER (PARTITION BY source, CLM_ID, SEGMENT) AS copies,
         max(LOAD_TS) OVER (PARTITION BY source, CLM_ID, SEGMENT) AS last_load_ts
  FROM c)
SELECT source, CLM_ID, SEGMENT, DESYNPUF_ID, CLM_FROM_DT, LOAD_TS AS first_load_ts, last_load_ts, copies
FROM ranked WHERE rn = 1
