-- Lovastatin fills at any date, duplicates kept. (DuckDB)
WITH fill AS (
  SELECT PDE_ID, DESYNPUF_ID AS patient_id, CASE WHEN regexp_full_match(SRVC_DT, '[0-9]{8}') THEN try_strptime(SRVC_DT, '%Y%m%d')::DATE END AS fill_date, PROD_SRVC_ID AS code
  FROM drug_events
  WHERE PROD_SRVC_ID IN (SELECT code FROM ndc_lists WHERE list_name = 'lovastatin'))
SELECT PDE_ID, patient_id, fill_date, code FROM fill
