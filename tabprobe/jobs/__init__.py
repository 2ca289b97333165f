"""Jobs: the library's operators bound to the service's tables.

Each job takes a SparkSession and the folder that holds the tables (one parquet file per
table, ``<folder>/<table>.parquet``) and returns a DataFrame. The tables are:

- ``bank_calls``: call records of a term-deposit telemarketing campaign, loaded in uploads;
- ``churn_accounts``: a bank's customer table with a churn flag;
- ``chat_messages``, ``shared_files``, ``model_replies``: the chat events, the files shared
  with them and the language model's replies of the analysis service.
"""
