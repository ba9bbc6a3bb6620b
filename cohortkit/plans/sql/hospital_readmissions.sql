-- Stays from every day that a claim covers. (DuckDB)
WITH span AS (
  SELECT DESYNPUF_ID AS patient_id, CLM_ID, CASE WHEN regexp_full_match(CLM_FROM_DT, '[0-9]{8}') THEN try_strptime(CLM_FROM_DT, '%Y%m%d')::DATE END AS start, CASE WHEN regexp_full_match(CLM_THRU_DT, '[0-9]{8}') THEN try_strptime(CLM_THRU_DT, '%Y%m%d')::DATE END AS stop
  FROM inpatient_claims WHERE DESYNPUF_ID IS NOT NULL),
valid AS (FROM span WHERE start <= stop),
covered AS (SELECT DISTINCT patient_id, CAST(unnest(generate_series(start, stop, INTERVAL 1 DAY)) AS DATE) AS day FROM valid),
-- Days touch across midnight, but a stay goes on only where one claim covers both.
linked AS (
  SELECT c.patient_id, c.day, NOT EXISTS (SELECT 1 FROM valid v WHERE v.patient_id = c.patient_id AND v.start < c.day AND v.stop >= c.day) AS first
  FROM covered c),
numbered AS (SELECT *, count(*) FILTER (first) OVER (PARTITION BY patient_id ORDER BY day) AS stay FROM linked),
stay AS (
  SELECT n.patient_id, n.stay, min(n.day) AS admitted, max(n.day) AS discharged, count(DISTINCT v.CLM_ID) AS claims
  FROM numbered n LEFT JOIN valid v ON v.patient_id = n.patient_id AND v.start = n.day GROUP BY ALL)
SELECT patient_id, admitted, discharged, claims, lead(admitted) OVER w AS next_admitted, coalesce(lead(admitted) OVER w - discharged <= 30, false) AS readmitted
FROM stay WINDOW w AS (PARTITION BY patient_id ORDER BY admitted)
