SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM greeting_log
WHERE topic IN ('greetings', 'greetings_spanish')
