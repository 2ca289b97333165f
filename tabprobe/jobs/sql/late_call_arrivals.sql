-- Per upload, rows loaded more than thirty days after the call.
-- DuckDB SQL over the table views; placeholder tokens and NaN count as missing.
SELECT upload_id, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(call_ts) > 2592000000000) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE call_ts IS NULL) AS BIGINT) AS n_unknown,
  max(epoch_us(loaded_at) - epoch_us(call_ts)) / 86400e6 AS max_lag_days
FROM bank_calls GROUP BY upload_id
