WITH d AS (SELECT DISTINCT seq, tableName, eventType, executeTime FROM row_changes)
SELECT date_trunc('hour', executeTime) AS hour, tableName, eventType, count(*) AS changes
FROM d GROUP BY ALL
