WITH rec AS (SELECT DISTINCT *, epoch_ms("timestamp") AS ms FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
SELECT "key", make_timestamp((ms - ms % 30000) * 1000) AS window_start,
       make_timestamp((ms - ms % 30000 + 30000) * 1000) AS window_end, count(*) AS "count"
FROM rec GROUP BY "key", ms - ms % 30000
