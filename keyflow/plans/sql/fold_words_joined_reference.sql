WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
SELECT "key", string_agg("value", '-' ORDER BY "timestamp", "partition", "offset") AS folded FROM rec GROUP BY "key"
