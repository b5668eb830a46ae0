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
