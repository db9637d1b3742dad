SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM order_log
