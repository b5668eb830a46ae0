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
), cart_events AS (SELECT * FROM cart WHERE addTime IS NOT NULL), m AS (
  SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$', ['u', 'ip', 'l', 't', 'meth', 'url', 'proto', 'st', 'by', 'ref', 'ag', 'ck', 'ad']) AS f
  FROM access_lines WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$')
), parsed AS (
  SELECT f.u AS f_user, f.ip AS ip, f.t AS requestTime, f.meth AS requestMethod, f.url AS requestUrl,
         f.proto AS requestProtocol, CAST(f.st AS INTEGER) AS responseStatus, f.by AS f_bytes, f.ref AS f_ref,
         f.ag AS f_agent, CAST(try_strptime(f.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS utc
  FROM m
), rows AS (
  SELECT CASE WHEN f_user <> '-' THEN f_user END AS uid, ip, requestTime, requestMethod, requestUrl, requestProtocol,
    responseStatus, CASE WHEN f_bytes = '-' THEN '0' ELSE f_bytes END AS responseBodyBytes,
    CASE WHEN f_ref <> '-' THEN f_ref END AS referer, CASE WHEN f_agent <> '-' THEN f_agent END AS userAgent,
    CASE WHEN f_ref <> '-' THEN nullif(regexp_extract(f_ref, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1), '') END AS referDomain,
    utc, strftime(utc, '%Y-%m-%d %H:%M:%S') AS requestDateTime
  FROM parsed WHERE utc IS NOT NULL
),
views AS (
  SELECT try_cast(regexp_extract(requestUrl, '[?&]goodsId=([^&]*)', 1) AS BIGINT) AS goodsId, count(*) AS views
  FROM rows
  WHERE split_part(requestUrl, '?', 1) = '/goods/detail.html'
    AND regexp_full_match(regexp_extract(requestUrl, '^[^?]*[?](?:[^&]*&)*?goodsId=([^&]*)', 1), '[0-9]+')
    AND regexp_matches(requestUrl, '[?&]goodsId=')
  GROUP BY 1
), firsts AS (SELECT min(msg_id) AS msg_id FROM cart_events GROUP BY value),
carts AS (SELECT try_cast(goodsId AS BIGINT) AS goodsId, count(*) AS carts FROM cart_events
          WHERE msg_id IN (SELECT msg_id FROM firsts) AND regexp_full_match(goodsId, '[0-9]+') GROUP BY 1),
units AS (SELECT goodsId, sum(goodsNum) AS units FROM (SELECT DISTINCT ON (seq) * FROM wide_rows WHERE eventType = 'insert' AND reason IS NULL) GROUP BY 1),
j AS (SELECT coalesce(v.goodsId, c.goodsId, u.goodsId) AS goodsId, coalesce(v.views, 0) AS views,
             coalesce(c.carts, 0) AS carts, coalesce(u.units, 0) AS units
      FROM views v FULL JOIN carts c ON c.goodsId = v.goodsId FULL JOIN units u ON u.goodsId = coalesce(v.goodsId, c.goodsId))
SELECT goodsId, views, carts, CAST(units AS BIGINT) AS units FROM j WHERE views > 0 OR carts > 0 OR units > 0
