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
), cart AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.goodsId') AS goodsId, json_extract_string(value, '$.userId') AS userId, CASE WHEN json_type(value, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) WHEN json_type(value, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.count'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) END AS count,
    json_extract_string(value, '$.guid') AS guid,
    CASE WHEN json_type(value, '$.addTime') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT)
         WHEN json_type(value, '$.addTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.addTime'), '[0-9]+') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT) END AS addTime,
    json_extract_string(value, '$.ip') AS ip
  FROM cart_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), cart_events AS (SELECT * FROM cart WHERE addTime IS NOT NULL),
cw AS (
  SELECT c.msg_id, c.value, c.goodsId, c.userId, c.count, c.guid,
    strftime(make_timestamp(0) + to_milliseconds(c.addTime), '%Y-%m-%d %H:%M:%S') AS addTime, c.ip,
    coalesce(x.c1_id IS NOT NULL AND x.s_id IS NOT NULL AND x.city_id IS NOT NULL AND x.region_id IS NOT NULL, false) AS ok,
    x.*, r.location
  FROM cart_events c LEFT JOIN ctx x ON CAST(x.g_id AS VARCHAR) = c.goodsId
  LEFT JOIN ip_ranges r ON (CASE WHEN regexp_full_match(c.ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      AND try_cast(split_part(c.ip, '.', 1) AS INTEGER) <= 255 AND try_cast(split_part(c.ip, '.', 2) AS INTEGER) <= 255
      AND try_cast(split_part(c.ip, '.', 3) AS INTEGER) <= 255 AND try_cast(split_part(c.ip, '.', 4) AS INTEGER) <= 255
    THEN try_cast(split_part(c.ip, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part(c.ip, '.', 2) AS BIGINT) * 65536
       + try_cast(split_part(c.ip, '.', 3) AS BIGINT) * 256 + try_cast(split_part(c.ip, '.', 4) AS BIGINT) END) BETWEEN r.ip_start AND r.ip_end
), cart_wide AS (
  SELECT msg_id, value, goodsId, userId, count, guid, addTime, ip,
    CASE WHEN ok THEN g_price ELSE 0.0 END AS goodsPrice, CASE WHEN ok THEN g_name ELSE '' END AS goodsName,
    CASE WHEN ok THEN c3_name ELSE '' END AS goodsCat3, CASE WHEN ok THEN c2_name ELSE '' END AS goodsCat2,
    CASE WHEN ok THEN c1_name ELSE '' END AS goodsCat1, CASE WHEN ok THEN CAST(g_shop AS VARCHAR) ELSE '' END AS shopId,
    CASE WHEN ok THEN s_name ELSE '' END AS shopName, CASE WHEN ok THEN CAST(region_id AS VARCHAR) ELSE '' END AS shopProvinceId,
    CASE WHEN ok THEN region_name ELSE '' END AS shopProvinceName, CASE WHEN ok THEN CAST(city_id AS VARCHAR) ELSE '' END AS shopCityId,
    CASE WHEN ok THEN city_name ELSE '' END AS shopCityName,
    CASE WHEN NOT ok OR location IS NULL THEN ''
       WHEN len(string_split(rtrim(location, '省'), '省')) >= 2 THEN string_split(rtrim(location, '省'), '省')[1] || '省'
       WHEN len(string_split(rtrim(location, '市'), '市')) >= 2 THEN string_split(rtrim(location, '市'), '市')[1] || '市'
       ELSE rtrim(location, '市') END AS clientProvince,
    CASE WHEN NOT ok OR location IS NULL THEN ''
       WHEN len(string_split(rtrim(location, '省'), '省')) >= 2 THEN string_split(rtrim(location, '省'), '省')[2]
       WHEN len(string_split(rtrim(location, '市'), '市')) >= 2 THEN string_split(rtrim(location, '市'), '市')[2]
       ELSE '' END AS clientCity
  FROM cw
),
firsts AS (SELECT min(msg_id) AS msg_id FROM cart_events GROUP BY value)
SELECT clientProvince, shopProvinceName, count(*) AS adds, sum(coalesce(count, 0)) AS units, count(DISTINCT userId) AS users
FROM cart_wide WHERE msg_id IN (SELECT msg_id FROM firsts) GROUP BY 1, 2
