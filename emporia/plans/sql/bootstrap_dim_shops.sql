SELECT coalesce(CAST(shopId AS INTEGER), 0) AS shopId, coalesce(CAST(areaId AS INTEGER), 0) AS areaId,
       shopName, shopCompany
FROM db_shops
