-- Claim rows with a missing or malformed patient id or claim start date, with the first reason. (DuckDB)
WITH c AS (
  SELECT 'inpatient' AS source, CLM_ID, LOAD_TS, DESYNPUF_ID, CLM_FROM_DT FROM inpatient_claims
  UNION ALL SELECT 'outpatient' AS source, CLM_ID, LOAD_TS, DESYNPUF_ID, CLM_FROM_DT FROM outpatient_claims
  UNION ALL SELECT 'carrier' AS source, CLM_ID, LOAD_TS, DESYNPUF_ID, CLM_FROM_DT FROM carrier_claims),
r AS (
  SELECT *, CASE WHEN DESYNPUF_ID IS NULL THEN 'missing_patient'
                 WHEN NOT regexp_full_match(DESYNPUF_ID, '[0-9A-F]{16}') THEN 'bad_patient'
                 WHEN CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{8}') THEN try_strptime(CLM_FROM_DT, '%Y%m%d')::DATE END IS NULL THEN 'bad_from_date' END AS reason
  FROM c)
SELECT source, CLM_ID, LOAD_TS, DESYNPUF_ID, CLM_FROM_DT, reason FROM r WHERE reason IS NOT NULL
