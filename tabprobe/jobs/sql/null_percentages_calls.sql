-- Percentage of missing cells per column of the call records.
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
SELECT 'call_id' AS column_name, (count(*) - count(call_id)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'upload_id' AS column_name, (count(*) - count(upload_id)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'loaded_at' AS column_name, (count(*) - count(loaded_at)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'call_ts' AS column_name, (count(*) - count(call_ts)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'age' AS column_name, (count(*) - count(age)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'job' AS column_name, (count(*) - count(job)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'marital' AS column_name, (count(*) - count(marital)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'education' AS column_name, (count(*) - count(education)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'credit_default' AS column_name, (count(*) - count(credit_default)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'balance' AS column_name, (count(*) - count(balance)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'housing' AS column_name, (count(*) - count(housing)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'loan' AS column_name, (count(*) - count(loan)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'contact' AS column_name, (count(*) - count(contact)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'day' AS column_name, (count(*) - count(day)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'month' AS column_name, (count(*) - count(month)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'duration' AS column_name, (count(*) - count(duration)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'campaign' AS column_name, (count(*) - count(campaign)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'pdays' AS column_name, (count(*) - count(pdays)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'previous' AS column_name, (count(*) - count(previous)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'poutcome' AS column_name, (count(*) - count(poutcome)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'y' AS column_name, (count(*) - count(y)) * 100.0 / count(*) AS null_pct FROM calls
UNION ALL
SELECT 'agent_note' AS column_name, (count(*) - count(agent_note)) * 100.0 / count(*) AS null_pct FROM calls
