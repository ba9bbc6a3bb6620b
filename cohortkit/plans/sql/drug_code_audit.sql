-- Fills missing the lovastatin list as written but matching once zero-padded. (DuckDB)
WITH lov AS (SELECT DISTINCT code FROM ndc_lists WHERE list_name = 'lovastatin'),
n AS (
  SELECT PDE_ID, DESYNPUF_ID, SRVC_DT, PROD_SRVC_ID, regexp_replace(PROD_SRVC_ID, '[^0-9]', '', 'g') AS digits
  FROM drug_events WHERE PROD_SRVC_ID IS NULL OR PROD_SRVC_ID NOT IN (SELECT code FROM lov)),
m AS (SELECT *, CASE WHEN length(digits) BETWEEN 1 AND 11 THEN lpad(digits, 11, '0') END AS normalized_code FROM n)
SELECT PDE_ID, DESYNPUF_ID, SRVC_DT, PROD_SRVC_ID, normalized_code FROM m
WHERE normalized_code IN (SELECT code FROM lov WHERE regexp_full_match(code, '[0-9]{11}'))
