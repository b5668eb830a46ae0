SELECT 'dim_goods' AS dim_table, count(*) AS rows FROM db_goods
UNION ALL SELECT 'dim_shops', count(*) FROM db_shops
UNION ALL SELECT 'dim_goods_cats', count(*) FROM db_goods_cats
UNION ALL SELECT 'dim_org', count(*) FROM db_org
UNION ALL SELECT 'dim_shop_cats', count(*) FROM db_shop_cats
