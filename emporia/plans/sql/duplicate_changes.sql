SELECT seq, any_value(tableName) AS tableName, count(*) AS copies
FROM row_changes GROUP BY seq HAVING count(*) > 1
