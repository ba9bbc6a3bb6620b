-- Code-list lines that are blank, not eleven digits, or repeat an earlier line of their list. (DuckDB)
SELECT list_name, line_no, code, problem FROM (
  SELECT list_name, line_no, code,
         CASE WHEN regexp_full_match(code, '\s*') THEN 'blank'
              WHEN NOT regexp_full_match(code, '[0-9]{11}') THEN 'not_11_digits'
              WHEN line_no > min(line_no) OVER (PARTITION BY list_name, code) THEN 'repeat' END AS problem
  FROM ndc_lists)
WHERE problem IS NOT NULL
