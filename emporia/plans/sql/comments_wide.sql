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
), rev AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.userId') AS userId, json_extract_string(value, '$.userName') AS userName, json_extract_string(value, '$.orderGoodsId') AS orderGoodsId,
    CASE WHEN json_type(value, '$.starScore') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.starScore') AS INTEGER) WHEN json_type(value, '$.starScore') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.starScore'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.starScore') AS INTEGER) END AS starScore, json_extract_string(value, '$.comments') AS comments, json_extract_string(value, '$.assetsViedoJSON') AS assetsViedoJSON,
    json_extract_string(value, '$.goodsId') AS goodsId, CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) WHEN json_type(value, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.timestamp'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) END AS timestamp
  FROM review_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), review_events AS (SELECT * FROM rev WHERE starScore IS NOT NULL AND timestamp IS NOT NULL),
comments AS (
  SELECT r.msg_id, r.userId, r.userName, r.orderGoodsId, r.starScore, r.comments, r.assetsViedoJSON,
    strftime(make_timestamp(0) + to_milliseconds(r.timestamp), '%Y-%m-%d %H:%M:%S') AS createTime, r.goodsId,
    CASE WHEN g.goodsId IS NOT NULL THEN g.goodsName ELSE '' END AS goodsName,
    CASE WHEN g.goodsId IS NOT NULL THEN g.shopId ELSE 0 END AS shopId
  FROM review_events r LEFT JOIN dim_goods g ON CAST(g.goodsId AS VARCHAR) = r.goodsId
)
SELECT * FROM comments
