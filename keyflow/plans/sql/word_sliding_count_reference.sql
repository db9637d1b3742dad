WITH rec AS (SELECT DISTINCT *, epoch_ms("timestamp") AS ms FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL),
times AS (SELECT DISTINCT "key", ms FROM rec)
SELECT t."key", make_timestamp((t.ms - 5000) * 1000) AS window_start, make_timestamp(t.ms * 1000) AS window_end,
       count(*) AS "count"
FROM times t JOIN rec r ON r."key" = t."key" AND r.ms BETWEEN t.ms - 5000 AND t.ms
GROUP BY t."key", t.ms
