"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``access_log.parquet``, ``click_messages.parquet`` and so on) and returns the
job's result as a DataFrame. Jobs that must write (text, Parquet, JDBC, stream
checkpoints) write below the session's shared work folder
(``spark.checkpoint.dir``), each run into a fresh folder.
"""
