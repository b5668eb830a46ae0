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
),
v AS (
  SELECT shopId, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS valid_from, -9223372036854775808 AS ord, false AS deleted,
         areaId, shopName, shopCompany FROM (SELECT coalesce(CAST(shopId AS INTEGER), 0) AS shopId, coalesce(CAST(areaId AS INTEGER), 0) AS areaId,
       shopName, shopCompany
FROM db_shops)
  UNION ALL
  SELECT a.shopId, a.ord, e.executeTime, a.ord, a.deleted, a.areaId, a.shopName, a.shopCompany
  FROM applied a JOIN (SELECT DISTINCT seq, executeTime FROM row_changes) e ON e.seq = a.ord
), n AS (SELECT *, lead(valid_from) OVER (PARTITION BY shopId ORDER BY ord) AS valid_to FROM v)
SELECT shopId, seq, valid_from, valid_to, areaId, shopName, shopCompany FROM n WHERE NOT deleted
