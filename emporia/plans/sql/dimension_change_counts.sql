SELECT 'dim_goods' AS dim_table,
  count(*) FILTER (WHERE b.goodsId IS NULL) AS added,
  count(*) FILTER (WHERE a.goodsId IS NULL) AS removed,
  count(*) FILTER (WHERE a.goodsId IS NOT NULL AND b.goodsId IS NOT NULL AND NOT (b.goodsName IS NOT DISTINCT FROM a.goodsName AND b.shopId IS NOT DISTINCT FROM a.shopId AND b.goodsCatId IS NOT DISTINCT FROM a.goodsCatId AND b.shopPrice IS NOT DISTINCT FROM a.shopPrice)) AS changed,
  count(*) FILTER (WHERE a.goodsId IS NOT NULL AND b.goodsId IS NOT NULL AND (b.goodsName IS NOT DISTINCT FROM a.goodsName AND b.shopId IS NOT DISTINCT FROM a.shopId AND b.goodsCatId IS NOT DISTINCT FROM a.goodsCatId AND b.shopPrice IS NOT DISTINCT FROM a.shopPrice)) AS unchanged
FROM (SELECT goodsId, goodsName, coalesce(shopId, 0) AS shopId,
       coalesce(CAST(goodsCatId AS INTEGER), 0) AS goodsCatId, coalesce(shopPrice, 0.0) AS shopPrice
FROM db_goods) b FULL JOIN (WITH ch AS (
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
SELECT goodsId, goodsName, shopId, goodsCatId, shopPrice FROM ranked WHERE rn = 1 AND NOT deleted) a ON a.goodsId = b.goodsId
UNION ALL
SELECT 'dim_shops' AS dim_table,
  count(*) FILTER (WHERE b.shopId IS NULL) AS added,
  count(*) FILTER (WHERE a.shopId IS NULL) AS removed,
  count(*) FILTER (WHERE a.shopId IS NOT NULL AND b.shopId IS NOT NULL AND NOT (b.areaId IS NOT DISTINCT FROM a.areaId AND b.shopName IS NOT DISTINCT FROM a.shopName AND b.shopCompany IS NOT DISTINCT FROM a.shopCompany)) AS changed,
  count(*) FILTER (WHERE a.shopId IS NOT NULL AND b.shopId IS NOT NULL AND (b.areaId IS NOT DISTINCT FROM a.areaId AND b.shopName IS NOT DISTINCT FROM a.shopName AND b.shopCompany IS NOT DISTINCT FROM a.shopCompany)) AS unchanged
FROM (SELECT coalesce(CAST(shopId AS INTEGER), 0) AS shopId, coalesce(CAST(areaId AS INTEGER), 0) AS areaId,
       shopName, shopCompany
FROM db_shops) b FULL JOIN (WITH ch AS (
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
SELECT shopId, areaId, shopName, shopCompany FROM ranked WHERE rn = 1 AND NOT deleted) a ON a.shopId = b.shopId
UNION ALL
SELECT 'dim_goods_cats' AS dim_table,
  count(*) FILTER (WHERE b.catId IS NULL) AS added,
  count(*) FILTER (WHERE a.catId IS NULL) AS removed,
  count(*) FILTER (WHERE a.catId IS NOT NULL AND b.catId IS NOT NULL AND NOT (b.parentId IS NOT DISTINCT FROM a.parentId AND b.catName IS NOT DISTINCT FROM a.catName AND b.cat_level IS NOT DISTINCT FROM a.cat_level)) AS changed,
  count(*) FILTER (WHERE a.catId IS NOT NULL AND b.catId IS NOT NULL AND (b.parentId IS NOT DISTINCT FROM a.parentId AND b.catName IS NOT DISTINCT FROM a.catName AND b.cat_level IS NOT DISTINCT FROM a.cat_level)) AS unchanged
FROM (SELECT coalesce(CAST(catId AS VARCHAR), '0') AS catId, coalesce(CAST(parentId AS VARCHAR), '0') AS parentId,
       catName, coalesce(CAST(cat_level AS VARCHAR), '0') AS cat_level
FROM db_goods_cats) b FULL JOIN (WITH applied AS (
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
SELECT catId, parentId, catName, cat_level FROM ranked WHERE rn = 1 AND NOT deleted) a ON a.catId = b.catId
UNION ALL
SELECT 'dim_org' AS dim_table,
  count(*) FILTER (WHERE b.orgId IS NULL) AS added,
  count(*) FILTER (WHERE a.orgId IS NULL) AS removed,
  count(*) FILTER (WHERE a.orgId IS NOT NULL AND b.orgId IS NOT NULL AND NOT (b.parentId IS NOT DISTINCT FROM a.parentId AND b.orgName IS NOT DISTINCT FROM a.orgName AND b.orgLevel IS NOT DISTINCT FROM a.orgLevel)) AS changed,
  count(*) FILTER (WHERE a.orgId IS NOT NULL AND b.orgId IS NOT NULL AND (b.parentId IS NOT DISTINCT FROM a.parentId AND b.orgName IS NOT DISTINCT FROM a.orgName AND b.orgLevel IS NOT DISTINCT FROM a.orgLevel)) AS unchanged
FROM (SELECT coalesce(CAST(orgId AS INTEGER), 0) AS orgId, coalesce(CAST(parentId AS INTEGER), 0) AS parentId,
       orgName, coalesce(CAST(orgLevel AS INTEGER), 0) AS orgLevel
FROM db_org) b FULL JOIN (WITH ch AS (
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
SELECT orgId, parentId, orgName, orgLevel FROM ranked WHERE rn = 1 AND NOT deleted) a ON a.orgId = b.orgId
UNION ALL
SELECT 'dim_shop_cats' AS dim_table,
  count(*) FILTER (WHERE b.catId IS NULL) AS added,
  count(*) FILTER (WHERE a.catId IS NULL) AS removed,
  count(*) FILTER (WHERE a.catId IS NOT NULL AND b.catId IS NOT NULL AND NOT (b.parentId IS NOT DISTINCT FROM a.parentId AND b.catName IS NOT DISTINCT FROM a.catName AND b.catSort IS NOT DISTINCT FROM a.catSort)) AS changed,
  count(*) FILTER (WHERE a.catId IS NOT NULL AND b.catId IS NOT NULL AND (b.parentId IS NOT DISTINCT FROM a.parentId AND b.catName IS NOT DISTINCT FROM a.catName AND b.catSort IS NOT DISTINCT FROM a.catSort)) AS unchanged
FROM (SELECT coalesce(CAST(catId AS VARCHAR), '0') AS catId, coalesce(CAST(parentId AS VARCHAR), '0') AS parentId,
       catName, coalesce(CAST(catSort AS VARCHAR), '0') AS catSort
FROM db_shop_cats) b FULL JOIN (WITH applied AS (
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
SELECT catId, parentId, catName, catSort FROM ranked WHERE rn = 1 AND NOT deleted) a ON a.catId = b.catId
