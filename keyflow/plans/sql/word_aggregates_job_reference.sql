WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
SELECT "key", list_sort(list_distinct(list("value"))) AS valueList, count(*) AS runningCount FROM rec GROUP BY "key"
