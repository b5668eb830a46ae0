WITH dim_goods AS (
WITH ch AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS goodsId,
    columns['goodsName'] AS goodsName,
    CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS BIGINT) END AS shopId,
    CASE WHEN regexp_full_match(columns['goodsCatId'], '-?[0-9]+') THEN try_cast(columns['goodsCatId'] AS INTEGER) END AS goodsCatId,
    CASE WHEN regexp_full_match(columns['shopPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN try_cast(trim(columns['shopPrice']) AS DOUBLE) END AS shopPrice
  FROM row_changes
  WHERE tableName = 'goods' AND eventType IN ('insert', 'update', 'delete')
), applied AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, goodsId, goodsName, shopId, goodsCatId, shopPrice
  FROM ch
  WHERE goodsId IS NOT NULL
    AND (eventType = 'delete' OR (shopId IS NOT NULL AND goodsCatId IS NOT NULL AND shopPrice IS NOT NULL))
), candidates AS (
  SELECT -9223372036854775808 AS ord, false AS deleted, goodsId, goodsName, coalesce(shopId, 0) AS shopId,
         coalesce(CAST(goodsCatId AS INTEGER), 0) AS goodsCatId, coalesce(shopPrice, 0.0) AS shopPrice
  FROM db_goods
  UNION ALL
  SELECT * FROM applied
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY goodsId ORDER BY ord DESC) AS rn FROM candidates
)
SELECT goodsId, goodsName, shopId, goodsCatId, shopPrice FROM ranked WHERE rn = 1 AND NOT deleted
),
dim_shops AS (
WITH ch AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS INTEGER) END AS shopId,
    CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END AS areaId,
    columns['shopName'] AS shopName, columns['shopCompany'] AS shopCompany
  FROM row_changes
  WHERE tableName = 'shops' AND eventType IN ('insert', 'update', 'delete')
), applied AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, shopId, areaId, shopName, shopCompany
  FROM ch WHERE shopId IS NOT NULL AND (eventType = 'delete' OR areaId IS NOT NULL)
), candidates AS (
  SELECT -9223372036854775808 AS ord, false AS deleted, coalesce(CAST(shopId AS INTEGER), 0) AS shopId,
         coalesce(CAST(areaId AS INTEGER), 0) AS areaId, shopName, shopCompany
  FROM db_shops
  UNION ALL
  SELECT * FROM applied
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shopId ORDER BY ord DESC) AS rn FROM candidates
)
SELECT shopId, areaId, shopName, shopCompany FROM ranked WHERE rn = 1 AND NOT deleted
),
dim_goods_cats AS (
WITH applied AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, columns['catId'] AS catId,
         columns['parentId'] AS parentId, columns['catName'] AS catName, columns['cat_level'] AS cat_level
  FROM row_changes
  WHERE tableName = 'goods_cats' AND eventType IN ('insert', 'update', 'delete') AND columns['catId'] IS NOT NULL
), candidates AS (
  SELECT -9223372036854775808 AS ord, false AS deleted, coalesce(CAST(catId AS VARCHAR), '0') AS catId,
         coalesce(CAST(parentId AS VARCHAR), '0') AS parentId, catName,
         coalesce(CAST(cat_level AS VARCHAR), '0') AS cat_level
  FROM db_goods_cats
  UNION ALL
  SELECT * FROM applied
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY catId ORDER BY ord DESC) AS rn FROM candidates
)
SELECT catId, parentId, catName, cat_level FROM ranked WHERE rn = 1 AND NOT deleted
),
dim_org AS (
WITH ch AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['orgId'], '-?[0-9]+') THEN try_cast(columns['orgId'] AS INTEGER) END AS orgId,
    CASE WHEN regexp_full_match(columns['parentId'], '-?[0-9]+') THEN try_cast(columns['parentId'] AS INTEGER) END AS parentId,
    columns['orgName'] AS orgName,
    CASE WHEN regexp_full_match(columns['orgLevel'], '-?[0-9]+') THEN try_cast(columns['orgLevel'] AS INTEGER) END AS orgLevel
  FROM row_changes
  WHERE tableName = 'org' AND eventType IN ('insert', 'update', 'delete')
), applied AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, orgId, parentId, orgName, orgLevel
  FROM ch WHERE orgId IS NOT NULL AND (eventType = 'delete' OR (parentId IS NOT NULL AND orgLevel IS NOT NULL))
), candidates AS (
  SELECT -9223372036854775808 AS ord, false AS deleted, coalesce(CAST(orgId AS INTEGER), 0) AS orgId,
         coalesce(CAST(parentId AS INTEGER), 0) AS parentId, orgName, coalesce(orgLevel, 0) AS orgLevel
  FROM db_org
  UNION ALL
  SELECT * FROM applied
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY orgId ORDER BY ord DESC) AS rn FROM candidates
)
SELECT orgId, parentId, orgName, orgLevel FROM ranked WHERE rn = 1 AND NOT deleted
),
dim_shop_cats AS (
WITH applied AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, columns['catId'] AS catId,
         columns['parentId'] AS parentId, columns['catName'] AS catName, columns['catSort'] AS catSort
  FROM row_changes
  WHERE tableName = 'shop_cats' AND eventType IN ('insert', 'update', 'delete') AND columns['catId'] IS NOT NULL
), candidates AS (
  SELECT -9223372036854775808 AS ord, false AS deleted, coalesce(CAST(catId AS VARCHAR), '0') AS catId,
         coalesce(CAST(parentId AS VARCHAR), '0') AS parentId, catName,
         coalesce(CAST(catSort AS VARCHAR), '0') AS catSort
  FROM db_shop_cats
  UNION ALL
  SELECT * FROM applied
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY catId ORDER BY ord DESC) AS rn FROM candidates
)
SELECT catId, parentId, catName, catSort FROM ranked WHERE rn = 1 AND NOT deleted
),
ctx AS (
  SELECT g.goodsId AS g_id, g.goodsName AS g_name, g.shopId AS g_shop, g.goodsCatId AS g_cat,
         g.shopPrice AS g_price,
         c3.catId AS c3_id, c3.catName AS c3_name, c2.catId AS c2_id, c2.catName AS c2_name,
         c1.catId AS c1_id, c1.catName AS c1_name,
         s.shopId AS s_id, s.areaId AS s_area, s.shopName AS s_name, s.shopCompany AS s_company,
         ci.orgId AS city_id, ci.orgName AS city_name, ci.parentId AS city_parent,
         r.orgId AS region_id, r.orgName AS region_name
  FROM dim_goods g
  LEFT JOIN dim_goods_cats c3 ON c3.catId = CAST(g.goodsCatId AS VARCHAR)
  LEFT JOIN dim_goods_cats c2 ON c2.catId = c3.parentId
  LEFT JOIN dim_goods_cats c1 ON c1.catId = c2.parentId
  LEFT JOIN dim_shops s ON CAST(s.shopId AS BIGINT) = g.shopId
  LEFT JOIN dim_org ci ON ci.orgId = s.areaId
  LEFT JOIN dim_org r ON r.orgId = ci.parentId
),
lines AS (
  SELECT seq, eventType, executeTime, columns['ogId'] AS raw_og,
    CASE WHEN regexp_full_match(columns['ogId'], '-?[0-9]+') THEN try_cast(columns['ogId'] AS BIGINT) END AS ogId,
    CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END AS orderId,
    CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS goodsId,
    CASE WHEN regexp_full_match(columns['goodsNum'], '-?[0-9]+') THEN try_cast(columns['goodsNum'] AS BIGINT) END AS goodsNum,
    CASE WHEN regexp_full_match(columns['goodsPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsPrice']) AS DOUBLE) END AS goodsPrice
  FROM row_changes WHERE tableName = 'order_goods'
),
wide AS (
  SELECT l.*, x.*,
    CASE
      WHEN l.ogId IS NULL THEN 'bad ogId'
      WHEN l.eventType <> 'delete' AND (l.orderId IS NULL OR l.goodsId IS NULL OR l.goodsNum IS NULL OR l.goodsPrice IS NULL) THEN 'bad number'
      WHEN x.g_id IS NULL THEN 'unknown goods'
      WHEN x.c1_id IS NULL THEN 'missing level'
      WHEN CASE WHEN regexp_full_match(x.c3_id, '-?[0-9]+') THEN try_cast(x.c3_id AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(x.c2_id, '-?[0-9]+') THEN try_cast(x.c2_id AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(x.c1_id, '-?[0-9]+') THEN try_cast(x.c1_id AS INTEGER) END IS NULL THEN 'non-integer'
    END AS reason,
    l.seq AS seq_, l.ogId AS og_
  FROM lines l LEFT JOIN ctx x ON x.g_id = l.goodsId
),
wide_rows AS (
  SELECT seq, eventType, executeTime, raw_og, reason, ogId, orderId, goodsId, goodsNum, goodsPrice, g_name AS goodsName,
    CASE WHEN s_id IS NOT NULL THEN g_shop ELSE 0 END AS shopId,
    CASE WHEN regexp_full_match(c3_id, '-?[0-9]+') THEN try_cast(c3_id AS INTEGER) END AS goodsThirdCatId, c3_name AS goodsThirdCatName,
    CASE WHEN regexp_full_match(c2_id, '-?[0-9]+') THEN try_cast(c2_id AS INTEGER) END AS goodsSecondCatId, c2_name AS goodsSecondCatName,
    CASE WHEN regexp_full_match(c1_id, '-?[0-9]+') THEN try_cast(c1_id AS INTEGER) END AS goodsFirstCatId, c1_name AS goodsFirstCatName,
    CASE WHEN s_id IS NOT NULL THEN s_area ELSE 0 END AS areaId,
    CASE WHEN s_id IS NOT NULL THEN s_name ELSE '' END AS shopName,
    CASE WHEN s_id IS NOT NULL THEN s_company ELSE '' END AS shopCompany,
    CASE WHEN city_id IS NOT NULL THEN city_id ELSE 0 END AS cityId,
    CASE WHEN city_id IS NOT NULL THEN city_name ELSE '' END AS cityName,
    CASE WHEN region_id IS NOT NULL THEN region_id ELSE 0 END AS regionId,
    CASE WHEN region_id IS NOT NULL THEN region_name ELSE '' END AS regionName
  FROM wide
), cart AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.goodsId') AS goodsId, json_extract_string(value, '$.userId') AS userId, CASE WHEN json_type(value, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) WHEN json_type(value, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.count'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) END AS count,
    json_extract_string(value, '$.guid') AS guid,
    CASE WHEN json_type(value, '$.addTime') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT)
         WHEN json_type(value, '$.addTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.addTime'), '[0-9]+') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT) END AS addTime,
    json_extract_string(value, '$.ip') AS ip
  FROM cart_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), cart_events AS (SELECT * FROM cart WHERE addTime IS NOT NULL), typed AS (
  SELECT seq, eventType, executeTime,
    CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END AS orderId,
    columns['orderNo'] AS orderNo,
    CASE WHEN regexp_full_match(columns['userId'], '-?[0-9]+') THEN try_cast(columns['userId'] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(columns['orderStatus'], '-?[0-9]+') THEN try_cast(columns['orderStatus'] AS INTEGER) END AS orderStatus,
    CASE WHEN regexp_full_match(columns['goodsMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsMoney']) AS DOUBLE) END AS goodsMoney,
    CASE WHEN regexp_full_match(columns['deliverType'], '-?[0-9]+') THEN try_cast(columns['deliverType'] AS INTEGER) END AS deliverType,
    CASE WHEN regexp_full_match(columns['deliverMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['deliverMoney']) AS DOUBLE) END AS deliverMoney,
    CASE WHEN regexp_full_match(columns['totalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['totalMoney']) AS DOUBLE) END AS totalMoney,
    CASE WHEN regexp_full_match(columns['realTotalMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['realTotalMoney']) AS DOUBLE) END AS realTotalMoney,
    CASE WHEN regexp_full_match(columns['payType'], '-?[0-9]+') THEN try_cast(columns['payType'] AS INTEGER) END AS payType,
    CASE WHEN regexp_full_match(columns['isPay'], '-?[0-9]+') THEN try_cast(columns['isPay'] AS INTEGER) END AS isPay,
    CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END AS areaId,
    columns['areaIdPath'] AS areaIdPath,
    columns['userName'] AS userName,
    columns['userAddress'] AS userAddress,
    columns['userPhone'] AS userPhone,
    CASE WHEN regexp_full_match(columns['orderScore'], '-?[0-9]+') THEN try_cast(columns['orderScore'] AS INTEGER) END AS orderScore,
    CASE WHEN regexp_full_match(columns['isInvoice'], '-?[0-9]+') THEN try_cast(columns['isInvoice'] AS INTEGER) END AS isInvoice,
    columns['invoiceClient'] AS invoiceClient,
    columns['orderRemarks'] AS orderRemarks,
    CASE WHEN regexp_full_match(columns['orderSrc'], '-?[0-9]+') THEN try_cast(columns['orderSrc'] AS INTEGER) END AS orderSrc,
    CASE WHEN regexp_full_match(columns['needPay'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['needPay']) AS DOUBLE) END AS needPay,
    CASE WHEN regexp_full_match(columns['payRand'], '-?[0-9]+') THEN try_cast(columns['payRand'] AS INTEGER) END AS payRand,
    CASE WHEN regexp_full_match(columns['orderType'], '-?[0-9]+') THEN try_cast(columns['orderType'] AS INTEGER) END AS orderType,
    CASE WHEN regexp_full_match(columns['isRefund'], '-?[0-9]+') THEN try_cast(columns['isRefund'] AS INTEGER) END AS isRefund,
    CASE WHEN regexp_full_match(columns['isAppraise'], '-?[0-9]+') THEN try_cast(columns['isAppraise'] AS INTEGER) END AS isAppraise,
    CASE WHEN regexp_full_match(columns['cancelReason'], '-?[0-9]+') THEN try_cast(columns['cancelReason'] AS INTEGER) END AS cancelReason,
    CASE WHEN regexp_full_match(columns['rejectReason'], '-?[0-9]+') THEN try_cast(columns['rejectReason'] AS INTEGER) END AS rejectReason,
    columns['rejectOtherReason'] AS rejectOtherReason,
    CASE WHEN regexp_full_match(columns['isClosed'], '-?[0-9]+') THEN try_cast(columns['isClosed'] AS INTEGER) END AS isClosed,
    columns['goodsSearchKeys'] AS goodsSearchKeys,
    columns['orderunique'] AS orderunique,
    columns['receiveTime'] AS receiveTime,
    columns['deliveryTime'] AS deliveryTime,
    columns['tradeNo'] AS tradeNo,
    CASE WHEN regexp_full_match(columns['dataFlag'], '-?[0-9]+') THEN try_cast(columns['dataFlag'] AS INTEGER) END AS dataFlag,
    columns['createTime'] AS createTime,
    CASE WHEN regexp_full_match(columns['settlementId'], '-?[0-9]+') THEN try_cast(columns['settlementId'] AS INTEGER) END AS settlementId,
    CASE WHEN regexp_full_match(columns['commissionFee'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['commissionFee']) AS DOUBLE) END AS commissionFee,
    CASE WHEN regexp_full_match(columns['scoreMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['scoreMoney']) AS DOUBLE) END AS scoreMoney,
    CASE WHEN regexp_full_match(columns['useScore'], '-?[0-9]+') THEN try_cast(columns['useScore'] AS INTEGER) END AS useScore,
    columns['orderCode'] AS orderCode,
    columns['extraJson'] AS extraJson,
    CASE WHEN regexp_full_match(columns['orderCodeTargetId'], '-?[0-9]+') THEN try_cast(columns['orderCodeTargetId'] AS INTEGER) END AS orderCodeTargetId,
    CASE WHEN regexp_full_match(columns['noticeDeliver'], '-?[0-9]+') THEN try_cast(columns['noticeDeliver'] AS INTEGER) END AS noticeDeliver,
    columns['invoiceJson'] AS invoiceJson,
    CASE WHEN regexp_full_match(columns['lockCashMoney'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['lockCashMoney']) AS DOUBLE) END AS lockCashMoney,
    columns['payTime'] AS payTime,
    CASE WHEN regexp_full_match(columns['isBatch'], '-?[0-9]+') THEN try_cast(columns['isBatch'] AS INTEGER) END AS isBatch,
    CASE WHEN regexp_full_match(columns['totalPayFee'], '-?[0-9]+') THEN try_cast(columns['totalPayFee'] AS INTEGER) END AS totalPayFee,
    columns['isFromCart'] AS isFromCart
  FROM row_changes WHERE tableName = 'orders'
),
feed AS (SELECT DISTINCT seq, orderId, userId FROM typed WHERE eventType = 'insert' AND orderId IS NOT NULL AND userId IS NOT NULL AND orderStatus IS NOT NULL AND goodsMoney IS NOT NULL AND deliverType IS NOT NULL AND deliverMoney IS NOT NULL AND totalMoney IS NOT NULL AND realTotalMoney IS NOT NULL AND payType IS NOT NULL AND isPay IS NOT NULL AND areaId IS NOT NULL AND orderScore IS NOT NULL AND isInvoice IS NOT NULL AND orderSrc IS NOT NULL AND needPay IS NOT NULL AND payRand IS NOT NULL AND orderType IS NOT NULL AND isRefund IS NOT NULL AND isAppraise IS NOT NULL AND cancelReason IS NOT NULL AND rejectReason IS NOT NULL AND isClosed IS NOT NULL AND dataFlag IS NOT NULL AND settlementId IS NOT NULL AND commissionFee IS NOT NULL AND scoreMoney IS NOT NULL AND useScore IS NOT NULL AND orderCodeTargetId IS NOT NULL AND noticeDeliver IS NOT NULL AND lockCashMoney IS NOT NULL AND isBatch IS NOT NULL AND totalPayFee IS NOT NULL),
lw AS (SELECT DISTINCT seq, orderId, goodsId, executeTime FROM wide_rows WHERE eventType = 'insert' AND reason IS NULL),
purchases AS (SELECT CAST(f.userId AS VARCHAR) AS userId, CAST(l.goodsId AS VARCHAR) AS goodsId, l.executeTime AS t
              FROM lw l JOIN feed f ON f.orderId = l.orderId),
adds AS (SELECT DISTINCT userId, goodsId, addTime, make_timestamp(0) + to_milliseconds(addTime) AS t
         FROM cart_events WHERE userId IS NOT NULL AND goodsId IS NOT NULL),
judged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM purchases p WHERE p.userId = a.userId AND p.goodsId = a.goodsId
                      AND p.t >= a.t AND p.t <= a.t + INTERVAL 24 HOUR) AS hit
  FROM adds a)
SELECT CAST(t AS DATE) AS day, count(*) AS adds, count(*) FILTER (WHERE hit) AS converted,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM judged GROUP BY 1
