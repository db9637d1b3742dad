"""Jobs and queries built from the operators: the orders application and its exercises.

Each query function takes a SparkSession and the folder that holds the
topic logs (``order_log.parquet``, ``store_log.parquet`` and so on) and
returns a DataFrame; nothing is collected to the driver.
"""
