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
gc AS (
  SELECT seq, eventType, columns['goodsId'] AS t_goodsId, columns['goodsSn'] AS t_goodsSn, columns['productNo'] AS t_productNo, columns['goodsName'] AS t_goodsName, columns['goodsImg'] AS t_goodsImg, columns['shopId'] AS t_shopId, columns['goodsType'] AS t_goodsType, columns['marketPrice'] AS t_marketPrice, columns['shopPrice'] AS t_shopPrice, columns['warnStock'] AS t_warnStock, columns['goodsStock'] AS t_goodsStock, columns['goodsUnit'] AS t_goodsUnit, columns['goodsTips'] AS t_goodsTips, columns['isSale'] AS t_isSale, columns['isBest'] AS t_isBest, columns['isHot'] AS t_isHot, columns['isNew'] AS t_isNew, columns['isRecom'] AS t_isRecom, columns['goodsCatIdPath'] AS t_goodsCatIdPath, columns['brandId'] AS t_brandId, columns['goodsDesc'] AS t_goodsDesc, columns['goodsStatus'] AS t_goodsStatus, columns['saleNum'] AS t_saleNum, columns['saleTime'] AS t_saleTime, columns['visitNum'] AS t_visitNum, columns['appraiseNum'] AS t_appraiseNum, columns['isSpec'] AS t_isSpec, columns['gallery'] AS t_gallery, columns['goodsSeoKeywords'] AS t_goodsSeoKeywords, columns['illegalRemarks'] AS t_illegalRemarks, columns['dataFlag'] AS t_dataFlag, columns['createTime'] AS t_createTime, columns['isFreeShipping'] AS t_isFreeShipping, columns['goodsSerachKeywords'] AS t_goodsSerachKeywords, columns['modifyTime'] AS t_modifyTime,
    columns['goodsCatId'] AS t_goodsCatId, columns['shopCatId1'] AS t_sc1, columns['shopCatId2'] AS t_sc2,
    CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS gid, CASE WHEN regexp_full_match(columns['goodsCatId'], '-?[0-9]+') THEN try_cast(columns['goodsCatId'] AS INTEGER) END AS leaf
  FROM row_changes WHERE tableName = 'goods'
), j AS (
  SELECT gc.*, c3.catId AS c3_id, c3.catName AS c3_name, c2.catId AS c2_id, c2.catName AS c2_name,
    c1.catId AS c1_id, c1.catName AS c1_name, s.shopId AS s_id, s.shopName AS s_name,
    ci.orgId AS city_id, ci.orgName AS city_name, r.orgId AS region_id, r.orgName AS region_name,
    a.catId AS a_id, a.catName AS a_name, b.catId AS b_id, b.catName AS b_name
  FROM gc
  LEFT JOIN dim_goods_cats c3 ON c3.catId = CAST(gc.leaf AS VARCHAR)
  LEFT JOIN dim_goods_cats c2 ON c2.catId = c3.parentId
  LEFT JOIN dim_goods_cats c1 ON c1.catId = c2.parentId
  LEFT JOIN dim_shops s ON CAST(s.shopId AS VARCHAR) = gc.t_shopId
  LEFT JOIN dim_org ci ON ci.orgId = s.areaId
  LEFT JOIN dim_org r ON r.orgId = ci.parentId
  LEFT JOIN dim_shop_cats a ON a.catId = gc.t_sc1
  LEFT JOIN dim_shop_cats b ON b.catId = gc.t_sc2
), w AS (
  SELECT *, CASE WHEN gid IS NULL THEN 'bad goodsId' WHEN leaf IS NULL THEN 'bad goodsCatId'
    WHEN c1_id IS NULL THEN 'missing level'
    WHEN CASE WHEN regexp_full_match(c3_id, '-?[0-9]+') THEN try_cast(c3_id AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(c2_id, '-?[0-9]+') THEN try_cast(c2_id AS INTEGER) END IS NULL OR CASE WHEN regexp_full_match(c1_id, '-?[0-9]+') THEN try_cast(c1_id AS INTEGER) END IS NULL THEN 'non-integer'
  END AS reason FROM j
)
SELECT seq,
  eventType,
  gid AS goodsId,
  t_goodsSn AS goodsSn,
  t_productNo AS productNo,
  t_goodsName AS goodsName,
  t_goodsImg AS goodsImg,
  t_shopId AS shopId,
  CASE WHEN s_id IS NOT NULL THEN s_name ELSE '' END AS shopName,
  t_goodsType AS goodsType,
  t_marketPrice AS marketPrice,
  t_shopPrice AS shopPrice,
  t_warnStock AS warnStock,
  t_goodsStock AS goodsStock,
  t_goodsUnit AS goodsUnit,
  t_goodsTips AS goodsTips,
  t_isSale AS isSale,
  t_isBest AS isBest,
  t_isHot AS isHot,
  t_isNew AS isNew,
  t_isRecom AS isRecom,
  t_goodsCatIdPath AS goodsCatIdPath,
  CASE WHEN regexp_full_match(c3_id, '-?[0-9]+') THEN try_cast(c3_id AS INTEGER) END AS goodsThirdCatId,
  c3_name AS goodsThirdCatName,
  CASE WHEN regexp_full_match(c2_id, '-?[0-9]+') THEN try_cast(c2_id AS INTEGER) END AS goodsSecondCatId,
  c2_name AS goodsSecondCatName,
  CASE WHEN regexp_full_match(c1_id, '-?[0-9]+') THEN try_cast(c1_id AS INTEGER) END AS goodsFirstCatId,
  c1_name AS goodsFirstCatName,
  CASE WHEN a_id IS NOT NULL THEN a_id ELSE '' END AS shopCatId1,
  CASE WHEN a_id IS NOT NULL THEN a_name ELSE '' END AS shopCatName1,
  CASE WHEN b_id IS NOT NULL THEN b_id ELSE '' END AS shopCatId2,
  CASE WHEN b_id IS NOT NULL THEN b_name ELSE '' END AS shopCatName2,
  t_brandId AS brandId,
  t_goodsDesc AS goodsDesc,
  t_goodsStatus AS goodsStatus,
  t_saleNum AS saleNum,
  t_saleTime AS saleTime,
  t_visitNum AS visitNum,
  t_appraiseNum AS appraiseNum,
  t_isSpec AS isSpec,
  t_gallery AS gallery,
  t_goodsSeoKeywords AS goodsSeoKeywords,
  t_illegalRemarks AS illegalRemarks,
  t_dataFlag AS dataFlag,
  t_createTime AS createTime,
  t_isFreeShipping AS isFreeShipping,
  t_goodsSerachKeywords AS goodsSerachKeywords,
  t_modifyTime AS modifyTime,
  CASE WHEN city_id IS NOT NULL THEN city_id ELSE 0 END AS cityId,
  CASE WHEN city_id IS NOT NULL THEN city_name ELSE '' END AS cityName,
  CASE WHEN region_id IS NOT NULL THEN region_id ELSE 0 END AS regionId,
  CASE WHEN region_id IS NOT NULL THEN region_name ELSE '' END AS regionName
FROM w WHERE reason IS NULL
