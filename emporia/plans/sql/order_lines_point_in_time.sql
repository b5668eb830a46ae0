WITH ch_dim_goods AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS goodsId,
    columns['goodsName'] AS goodsName,
    CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS BIGINT) END AS shopId,
    CASE WHEN regexp_full_match(columns['goodsCatId'], '-?[0-9]+') THEN try_cast(columns['goodsCatId'] AS INTEGER) END AS goodsCatId,
    CASE WHEN regexp_full_match(columns['shopPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN try_cast(trim(columns['shopPrice']) AS DOUBLE) END AS shopPrice
  FROM row_changes
  WHERE tableName = 'goods' AND eventType IN ('insert', 'update', 'delete')
), applied_dim_goods AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, goodsId, goodsName, shopId, goodsCatId, shopPrice
  FROM ch_dim_goods
  WHERE goodsId IS NOT NULL
    AND (eventType = 'delete' OR (shopId IS NOT NULL AND goodsCatId IS NOT NULL AND shopPrice IS NOT NULL))
),
v_dim_goods AS (
  SELECT CAST(goodsId AS BIGINT) AS k, -9223372036854775808 AS o, false AS deleted, goodsName, shopId, goodsCatId FROM (SELECT goodsId, goodsName, coalesce(shopId, 0) AS shopId,
       coalesce(CAST(goodsCatId AS INTEGER), 0) AS goodsCatId, coalesce(shopPrice, 0.0) AS shopPrice
FROM db_goods)
  UNION ALL
  SELECT CAST(goodsId AS BIGINT), ord, deleted, goodsName, shopId, goodsCatId FROM applied_dim_goods
),
applied_dim_goods_cats AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, columns['catId'] AS catId,
         columns['parentId'] AS parentId, columns['catName'] AS catName, columns['cat_level'] AS cat_level
  FROM row_changes
  WHERE tableName = 'goods_cats' AND eventType IN ('insert', 'update', 'delete') AND columns['catId'] IS NOT NULL
),
v_dim_goods_cats AS (
  SELECT CAST(catId AS VARCHAR) AS k, -9223372036854775808 AS o, false AS deleted, parentId, catName FROM (SELECT coalesce(CAST(catId AS VARCHAR), '0') AS catId, coalesce(CAST(parentId AS VARCHAR), '0') AS parentId,
       catName, coalesce(CAST(cat_level AS VARCHAR), '0') AS cat_level
FROM db_goods_cats)
  UNION ALL
  SELECT CAST(catId AS VARCHAR), ord, deleted, parentId, catName FROM applied_dim_goods_cats
),
ch_dim_shops AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['shopId'], '-?[0-9]+') THEN try_cast(columns['shopId'] AS INTEGER) END AS shopId,
    CASE WHEN regexp_full_match(columns['areaId'], '-?[0-9]+') THEN try_cast(columns['areaId'] AS INTEGER) END AS areaId,
    columns['shopName'] AS shopName, columns['shopCompany'] AS shopCompany
  FROM row_changes
  WHERE tableName = 'shops' AND eventType IN ('insert', 'update', 'delete')
), applied_dim_shops AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, shopId, areaId, shopName, shopCompany
  FROM ch_dim_shops WHERE shopId IS NOT NULL AND (eventType = 'delete' OR areaId IS NOT NULL)
),
v_dim_shops AS (
  SELECT CAST(shopId AS BIGINT) AS k, -9223372036854775808 AS o, false AS deleted, areaId, shopName, shopCompany FROM (SELECT coalesce(CAST(shopId AS INTEGER), 0) AS shopId, coalesce(CAST(areaId AS INTEGER), 0) AS areaId,
       shopName, shopCompany
FROM db_shops)
  UNION ALL
  SELECT CAST(shopId AS BIGINT), ord, deleted, areaId, shopName, shopCompany FROM applied_dim_shops
),
ch_dim_org AS (
  SELECT seq, eventType,
    CASE WHEN regexp_full_match(columns['orgId'], '-?[0-9]+') THEN try_cast(columns['orgId'] AS INTEGER) END AS orgId,
    CASE WHEN regexp_full_match(columns['parentId'], '-?[0-9]+') THEN try_cast(columns['parentId'] AS INTEGER) END AS parentId,
    columns['orgName'] AS orgName,
    CASE WHEN regexp_full_match(columns['orgLevel'], '-?[0-9]+') THEN try_cast(columns['orgLevel'] AS INTEGER) END AS orgLevel
  FROM row_changes
  WHERE tableName = 'org' AND eventType IN ('insert', 'update', 'delete')
), applied_dim_org AS (
  SELECT DISTINCT seq AS ord, eventType = 'delete' AS deleted, orgId, parentId, orgName, orgLevel
  FROM ch_dim_org WHERE orgId IS NOT NULL AND (eventType = 'delete' OR (parentId IS NOT NULL AND orgLevel IS NOT NULL))
),
v_dim_org AS (
  SELECT CAST(orgId AS BIGINT) AS k, -9223372036854775808 AS o, false AS deleted, parentId, orgName FROM (SELECT coalesce(CAST(orgId AS INTEGER), 0) AS orgId, coalesce(CAST(parentId AS INTEGER), 0) AS parentId,
       orgName, coalesce(CAST(orgLevel AS INTEGER), 0) AS orgLevel
FROM db_org)
  UNION ALL
  SELECT CAST(orgId AS BIGINT), ord, deleted, parentId, orgName FROM applied_dim_org
),
lines AS (
  SELECT DISTINCT seq,
    CASE WHEN regexp_full_match(columns['ogId'], '-?[0-9]+') THEN try_cast(columns['ogId'] AS BIGINT) END AS ogId, CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END AS orderId, CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS goodsId,
    CASE WHEN regexp_full_match(columns['goodsNum'], '-?[0-9]+') THEN try_cast(columns['goodsNum'] AS BIGINT) END AS goodsNum, CASE WHEN regexp_full_match(columns['goodsPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsPrice']) AS DOUBLE) END AS goodsPrice
  FROM row_changes WHERE tableName = 'order_goods' AND eventType = 'insert'
), ok AS (SELECT * FROM lines WHERE ogId IS NOT NULL AND orderId IS NOT NULL AND goodsId IS NOT NULL AND goodsNum IS NOT NULL AND goodsPrice IS NOT NULL),
s1 AS (SELECT l.*, CASE WHEN NOT g.deleted THEN g.goodsName END AS gname, CASE WHEN NOT g.deleted THEN g.shopId END AS gshop,
              CASE WHEN NOT g.deleted THEN g.goodsCatId END AS gcat, g.k IS NOT NULL AND NOT g.deleted AS ghit
       FROM ok l ASOF LEFT JOIN v_dim_goods g ON g.k = l.goodsId AND l.seq > g.o),
s2 AS (SELECT l.*, c.k IS NOT NULL AND NOT c.deleted AS c3hit, c.k AS c3id, c.catName AS c3name, c.parentId AS c3parent
       FROM s1 l ASOF LEFT JOIN v_dim_goods_cats c ON c.k = CAST(l.gcat AS VARCHAR) AND l.seq > c.o),
s3 AS (SELECT l.*, c.k IS NOT NULL AND NOT c.deleted AS c2hit, c.k AS c2id, c.catName AS c2name, c.parentId AS c2parent
       FROM s2 l ASOF LEFT JOIN v_dim_goods_cats c ON c.k = CASE WHEN l.c3hit THEN l.c3parent END AND l.seq > c.o),
s4 AS (SELECT l.*, c.k IS NOT NULL AND NOT c.deleted AS c1hit, c.k AS c1id, c.catName AS c1name
       FROM s3 l ASOF LEFT JOIN v_dim_goods_cats c ON c.k = CASE WHEN l.c2hit THEN l.c2parent END AND l.seq > c.o),
s5 AS (SELECT l.*, s.k IS NOT NULL AND NOT s.deleted AS shit, s.areaId AS sarea, s.shopName AS sname, s.shopCompany AS scomp
       FROM s4 l ASOF LEFT JOIN v_dim_shops s ON s.k = CASE WHEN l.ghit THEN l.gshop END AND l.seq > s.o),
s6 AS (SELECT l.*, o.k IS NOT NULL AND NOT o.deleted AS cityhit, o.orgName AS cityname, o.parentId AS cityparent
       FROM s5 l ASOF LEFT JOIN v_dim_org o ON o.k = CASE WHEN l.shit THEN l.sarea END AND l.seq > o.o),
s7 AS (SELECT l.*, o.k IS NOT NULL AND NOT o.deleted AS reghit, o.orgName AS regname
       FROM s6 l ASOF LEFT JOIN v_dim_org o ON o.k = CASE WHEN l.cityhit THEN l.cityparent END AND l.seq > o.o)
SELECT seq, ogId, orderId, goodsId, goodsNum, goodsPrice, gname AS goodsName,
  CASE WHEN shit THEN gshop ELSE 0 END AS shopId,
  CASE WHEN regexp_full_match(c3id, '-?[0-9]+') THEN try_cast(c3id AS INTEGER) END AS goodsThirdCatId, c3name AS goodsThirdCatName,
  CASE WHEN regexp_full_match(c2id, '-?[0-9]+') THEN try_cast(c2id AS INTEGER) END AS goodsSecondCatId, c2name AS goodsSecondCatName,
  CASE WHEN regexp_full_match(c1id, '-?[0-9]+') THEN try_cast(c1id AS INTEGER) END AS goodsFirstCatId, c1name AS goodsFirstCatName,
  CASE WHEN shit THEN sarea ELSE 0 END AS areaId, CASE WHEN shit THEN sname ELSE '' END AS shopName,
  CASE WHEN shit THEN scomp ELSE '' END AS shopCompany,
  CASE WHEN cityhit THEN sarea ELSE 0 END AS cityId, CASE WHEN cityhit THEN cityname ELSE '' END AS cityName,
  CASE WHEN reghit THEN cityparent ELSE 0 END AS regionId, CASE WHEN reghit THEN regname ELSE '' END AS regionName
FROM s7
WHERE ghit AND c3hit AND c2hit AND c1hit AND CASE WHEN regexp_full_match(c3id, '-?[0-9]+') THEN try_cast(c3id AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(c2id, '-?[0-9]+') THEN try_cast(c2id AS INTEGER) END IS NOT NULL
  AND CASE WHEN regexp_full_match(c1id, '-?[0-9]+') THEN try_cast(c1id AS INTEGER) END IS NOT NULL
