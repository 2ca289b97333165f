-- Churn rate per country, gender and product count.
-- DuckDB SQL over the table views; placeholder tokens and NaN count as missing.
WITH acc AS (
  SELECT CASE WHEN Geography IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE Geography END AS geography,
    CASE WHEN Gender IN ('Null','null','NULL','unknown','Unknown','UNKNOWN','NaN','nan','NAN') THEN NULL ELSE Gender END AS gender, NumOfProducts AS num_products, Exited
  FROM churn_accounts
)
SELECT geography, gender, num_products, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE Exited = 1) AS BIGINT) AS churned,
  count(*) FILTER (WHERE Exited = 1) * 1.0 / count(*) AS rate
FROM acc WHERE Exited IS NOT NULL GROUP BY geography, gender, num_products
