-- Route of each chat message, from its earliest delivery.
-- DuckDB SQL over the table views; placeholder tokens and NaN count as missing.
WITH firsts AS (
  SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_at) = 1
)
SELECT message_id, CASE
  WHEN coalesce(contains(text, 'analyze dataset'), false) THEN 'ask_upload'
  WHEN coalesce(contains(subtype, 'file_share'), false) THEN 'analyze'
  WHEN coalesce(NOT contains(lower(text), 'analyze dataset'), true) AND coalesce(subtype <> 'file_share', true) AND bot_id IS NULL THEN 'chat'
  ELSE 'ignored' END AS route
FROM firsts
