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
),
ex AS (SELECT seq, executeTime FROM row_changes),
v AS (
  SELECT goodsId, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS valid_from, -9223372036854775808 AS ord, false AS deleted,
         shopPrice, shopId, goodsCatId, goodsName FROM (SELECT goodsId, goodsName, coalesce(shopId, 0) AS shopId,
       coalesce(CAST(goodsCatId AS INTEGER), 0) AS goodsCatId, coalesce(shopPrice, 0.0) AS shopPrice
FROM db_goods)
  UNION ALL
  SELECT a.goodsId, a.ord, e.executeTime, a.ord, a.deleted, a.shopPrice, a.shopId, a.goodsCatId, a.goodsName
  FROM applied a JOIN (SELECT DISTINCT seq, executeTime FROM ex) e ON e.seq = a.ord
), n AS (SELECT *, lead(valid_from) OVER (PARTITION BY goodsId ORDER BY ord) AS valid_to FROM v)
SELECT goodsId, seq, valid_from, valid_to, shopPrice, shopId, goodsCatId, goodsName FROM n WHERE NOT deleted
