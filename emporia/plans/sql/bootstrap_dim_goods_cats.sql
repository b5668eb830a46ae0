SELECT coalesce(CAST(catId AS VARCHAR), '0') AS catId, coalesce(CAST(parentId AS VARCHAR), '0') AS parentId,
       catName, coalesce(CAST(cat_level AS VARCHAR), '0') AS cat_level
FROM db_goods_cats
