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
