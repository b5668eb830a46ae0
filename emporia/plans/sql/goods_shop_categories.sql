WITH sc AS (SELECT CAST(catId AS VARCHAR) AS catId, catName FROM db_shop_cats)
SELECT g.goodsId,
  CASE WHEN a.catId IS NOT NULL THEN a.catId ELSE '' END AS shopCatId1,
  CASE WHEN a.catId IS NOT NULL THEN a.catName ELSE '' END AS shopCatName1,
  CASE WHEN b.catId IS NOT NULL THEN b.catId ELSE '' END AS shopCatId2,
  CASE WHEN b.catId IS NOT NULL THEN b.catName ELSE '' END AS shopCatName2
FROM db_goods g LEFT JOIN sc a ON a.catId = CAST(g.shopCatId1 AS VARCHAR) LEFT JOIN sc b ON b.catId = CAST(g.shopCatId2 AS VARCHAR)
