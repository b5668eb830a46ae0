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
