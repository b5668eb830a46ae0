SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName = 'goods' AND eventType IN ('insert', 'update', 'delete')
  AND (CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END IS NULL OR (eventType <> 'delete' AND (CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['goodsCatId'], '-?[0-9]+') THEN try_cast(columns['goodsCatId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['shopPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['shopPrice']) AS DOUBLE) END IS NULL)))
UNION ALL
SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName = 'shops' AND eventType IN ('insert', 'update', 'delete')
  AND (CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS INTEGER) END IS NULL OR (eventType <> 'delete' AND (CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END IS NULL)))
UNION ALL
SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName = 'org' AND eventType IN ('insert', 'update', 'delete')
  AND (CASE WHEN regexp_full_match(columns['orgId'], '-?[0-9]+') THEN try_cast(columns['orgId'] AS INTEGER) END IS NULL OR (eventType <> 'delete' AND (CASE WHEN regexp_full_match(columns['orgId'], '-?[0-9]+') THEN try_cast(columns['orgId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['parentId'], '-?[0-9]+') THEN try_cast(columns['parentId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['orgLevel'], '-?[0-9]+') THEN try_cast(columns['orgLevel'] AS INTEGER) END IS NULL)))
UNION ALL
SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName = 'orders' AND eventType IN ('insert', 'update', 'delete')
  AND (CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END IS NULL OR (eventType <> 'delete' AND (CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['userId'], '-?[0-9]+') THEN try_cast(columns['userId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['orderStatus'], '-?[0-9]+') THEN try_cast(columns['orderStatus'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['goodsMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['deliverType'], '-?[0-9]+') THEN try_cast(columns['deliverType'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['deliverMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['deliverMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['totalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['totalMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['realTotalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['realTotalMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['payType'], '-?[0-9]+') THEN try_cast(columns['payType'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['isPay'], '-?[0-9]+') THEN try_cast(columns['isPay'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['orderScore'], '-?[0-9]+') THEN try_cast(columns['orderScore'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['isInvoice'], '-?[0-9]+') THEN try_cast(columns['isInvoice'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['orderSrc'], '-?[0-9]+') THEN try_cast(columns['orderSrc'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['needPay'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['needPay']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['payRand'], '-?[0-9]+') THEN try_cast(columns['payRand'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['orderType'], '-?[0-9]+') THEN try_cast(columns['orderType'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['isRefund'], '-?[0-9]+') THEN try_cast(columns['isRefund'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['isAppraise'], '-?[0-9]+') THEN try_cast(columns['isAppraise'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['cancelReason'], '-?[0-9]+') THEN try_cast(columns['cancelReason'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['rejectReason'], '-?[0-9]+') THEN try_cast(columns['rejectReason'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['isClosed'], '-?[0-9]+') THEN try_cast(columns['isClosed'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['dataFlag'], '-?[0-9]+') THEN try_cast(columns['dataFlag'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['settlementId'], '-?[0-9]+') THEN try_cast(columns['settlementId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['commissionFee'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['commissionFee']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['scoreMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['scoreMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['useScore'], '-?[0-9]+') THEN try_cast(columns['useScore'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['orderCodeTargetId'], '-?[0-9]+') THEN try_cast(columns['orderCodeTargetId'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['noticeDeliver'], '-?[0-9]+') THEN try_cast(columns['noticeDeliver'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['lockCashMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['lockCashMoney']) AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(columns['isBatch'], '-?[0-9]+') THEN try_cast(columns['isBatch'] AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(columns['totalPayFee'], '-?[0-9]+') THEN try_cast(columns['totalPayFee'] AS INTEGER) END IS NULL)))
UNION ALL
SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName = 'order_goods' AND eventType IN ('insert', 'update', 'delete')
  AND (CASE WHEN regexp_full_match(columns['ogId'], '-?[0-9]+') THEN try_cast(columns['ogId'] AS BIGINT) END IS NULL OR (eventType <> 'delete' AND (CASE WHEN regexp_full_match(columns['ogId'], '-?[0-9]+') THEN try_cast(columns['ogId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['goodsNum'], '-?[0-9]+') THEN try_cast(columns['goodsNum'] AS BIGINT) END IS NULL OR CASE WHEN regexp_full_match(columns['goodsPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsPrice']) AS DOUBLE) END IS NULL)))
UNION ALL
SELECT DISTINCT seq, tableName, eventType, 'x' AS reason FROM row_changes
WHERE tableName IN ('goods_cats', 'shop_cats') AND eventType IN ('insert', 'update', 'delete') AND columns['catId'] IS NULL
