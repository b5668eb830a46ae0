WITH RECURSIVE walk(start, cur, parent, path, depth, status) AS (
  SELECT c.catId, c.catId, c.parentId, [c.catId], 1,
         CASE WHEN c.parentId = 0 THEN 'root' WHEN p.catId IS NULL THEN 'broken' END
  FROM db_goods_cats c LEFT JOIN db_goods_cats p ON p.catId = c.parentId
  UNION ALL
  SELECT w.start, p.catId, p.parentId,
         CASE WHEN list_contains(w.path, p.catId) THEN w.path ELSE list_append(w.path, p.catId) END,
         CASE WHEN list_contains(w.path, p.catId) THEN w.depth ELSE w.depth + 1 END,
         CASE WHEN list_contains(w.path, p.catId) THEN 'cycle'
              WHEN p.parentId = 0 THEN 'root'
              WHEN NOT EXISTS (SELECT 1 FROM db_goods_cats q WHERE q.catId = p.parentId) THEN 'broken' END
  FROM walk w JOIN db_goods_cats p ON p.catId = w.parent
  WHERE w.status IS NULL
), done AS (SELECT * FROM walk WHERE status IS NOT NULL)
SELECT start AS catId, array_to_string(list_reverse(path), '_') || '_' AS path, CAST(depth AS INTEGER) AS depth,
       path[-1] AS root_id, status FROM done
