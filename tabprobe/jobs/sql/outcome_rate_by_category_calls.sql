-- Subscription rate per category of each text attribute of the call records.
-- DuckDB SQL over the table views; placeholder tokens and NaN count as missing.
WITH calls AS (
  SELECT call_id,
    upload_id,
    loaded_at,
    call_ts,
    age,
    CASE WHEN job IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE job END AS job,
    CASE WHEN marital IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE marital END AS marital,
    CASE WHEN education IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE education END AS education,
    CASE WHEN credit_default IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE credit_default END AS credit_default,
    CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
    CASE WHEN housing IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE housing END AS housing,
    CASE WHEN loan IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE loan END AS loan,
    CASE WHEN contact IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE contact END AS contact,
    day,
    CASE WHEN month IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE month END AS month,
    duration,
    campaign,
    pdays,
    previous,
    CASE WHEN poutcome IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE poutcome END AS poutcome,
    CASE WHEN y IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE y END AS y,
    CASE WHEN agent_note IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE agent_note END AS agent_note
  FROM bank_calls
)
, coded AS (SELECT *, CASE WHEN y = 'yes' THEN 1.0 WHEN y = 'no' THEN 0.0 END AS y_num FROM calls)
SELECT 'job' AS column_name, job AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE job IS NOT NULL GROUP BY job
UNION ALL
SELECT 'marital' AS column_name, marital AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE marital IS NOT NULL GROUP BY marital
UNION ALL
SELECT 'education' AS column_name, education AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE education IS NOT NULL GROUP BY education
UNION ALL
SELECT 'credit_default' AS column_name, credit_default AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE credit_default IS NOT NULL GROUP BY credit_default
UNION ALL
SELECT 'housing' AS column_name, housing AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE housing IS NOT NULL GROUP BY housing
UNION ALL
SELECT 'loan' AS column_name, loan AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE loan IS NOT NULL GROUP BY loan
UNION ALL
SELECT 'contact' AS column_name, contact AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE contact IS NOT NULL GROUP BY contact
UNION ALL
SELECT 'month' AS column_name, month AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'poutcome' AS column_name, poutcome AS value, CAST(count(y_num) AS BIGINT) AS n, avg(y_num) AS rate FROM coded WHERE poutcome IS NOT NULL GROUP BY poutcome
