-- Count, mean, sample deviation, extremes and quartiles of each numeric column of the call records.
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
SELECT 'call_id' AS column_name, CAST(count(call_id) AS BIGINT) AS n, avg(call_id) AS mean, stddev_samp(call_id) AS std, CAST(min(call_id) AS DOUBLE) AS min, quantile_cont(call_id, 0.25) AS q1, quantile_cont(call_id, 0.5) AS median, quantile_cont(call_id, 0.75) AS q3, CAST(max(call_id) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'upload_id' AS column_name, CAST(count(upload_id) AS BIGINT) AS n, avg(upload_id) AS mean, stddev_samp(upload_id) AS std, CAST(min(upload_id) AS DOUBLE) AS min, quantile_cont(upload_id, 0.25) AS q1, quantile_cont(upload_id, 0.5) AS median, quantile_cont(upload_id, 0.75) AS q3, CAST(max(upload_id) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS n, avg(age) AS mean, stddev_samp(age) AS std, CAST(min(age) AS DOUBLE) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3, CAST(max(age) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'balance' AS column_name, CAST(count(balance) AS BIGINT) AS n, avg(balance) AS mean, stddev_samp(balance) AS std, CAST(min(balance) AS DOUBLE) AS min, quantile_cont(balance, 0.25) AS q1, quantile_cont(balance, 0.5) AS median, quantile_cont(balance, 0.75) AS q3, CAST(max(balance) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'day' AS column_name, CAST(count(day) AS BIGINT) AS n, avg(day) AS mean, stddev_samp(day) AS std, CAST(min(day) AS DOUBLE) AS min, quantile_cont(day, 0.25) AS q1, quantile_cont(day, 0.5) AS median, quantile_cont(day, 0.75) AS q3, CAST(max(day) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'duration' AS column_name, CAST(count(duration) AS BIGINT) AS n, avg(duration) AS mean, stddev_samp(duration) AS std, CAST(min(duration) AS DOUBLE) AS min, quantile_cont(duration, 0.25) AS q1, quantile_cont(duration, 0.5) AS median, quantile_cont(duration, 0.75) AS q3, CAST(max(duration) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'campaign' AS column_name, CAST(count(campaign) AS BIGINT) AS n, avg(campaign) AS mean, stddev_samp(campaign) AS std, CAST(min(campaign) AS DOUBLE) AS min, quantile_cont(campaign, 0.25) AS q1, quantile_cont(campaign, 0.5) AS median, quantile_cont(campaign, 0.75) AS q3, CAST(max(campaign) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'pdays' AS column_name, CAST(count(pdays) AS BIGINT) AS n, avg(pdays) AS mean, stddev_samp(pdays) AS std, CAST(min(pdays) AS DOUBLE) AS min, quantile_cont(pdays, 0.25) AS q1, quantile_cont(pdays, 0.5) AS median, quantile_cont(pdays, 0.75) AS q3, CAST(max(pdays) AS DOUBLE) AS max FROM calls
UNION ALL
SELECT 'previous' AS column_name, CAST(count(previous) AS BIGINT) AS n, avg(previous) AS mean, stddev_samp(previous) AS std, CAST(min(previous) AS DOUBLE) AS min, quantile_cont(previous, 0.25) AS q1, quantile_cont(previous, 0.5) AS median, quantile_cont(previous, 0.75) AS q3, CAST(max(previous) AS DOUBLE) AS max FROM calls
