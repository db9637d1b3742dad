WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL)
SELECT "partition", "offset", "key", CASE WHEN "value" IS NULL THEN 'delete' ELSE 'upsert' END AS op, "value" FROM rec
