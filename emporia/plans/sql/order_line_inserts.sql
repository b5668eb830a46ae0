SELECT seq, executeTime, columns['ogId'] AS ogId
FROM row_changes
WHERE tableName = 'order_goods' AND eventType = 'insert'
