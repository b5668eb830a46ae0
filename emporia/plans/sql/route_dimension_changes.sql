SELECT seq, tableName, eventType, executeTime, columns
FROM row_changes
WHERE tableName IN ('goods', 'shops', 'goods_cats', 'org', 'shop_cats')
