SELECT goodsId, goodsName, coalesce(shopId, 0) AS shopId,
       coalesce(CAST(goodsCatId AS INTEGER), 0) AS goodsCatId, coalesce(shopPrice, 0.0) AS shopPrice
FROM db_goods
