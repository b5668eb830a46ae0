WITH total AS (SELECT count(DISTINCT seq) AS n FROM row_changes),
per_key AS (
  SELECT columns['goodsId'] AS goodsId, count(DISTINCT seq) AS changes
  FROM row_changes WHERE tableName = 'goods' AND columns['goodsId'] IS NOT NULL
  GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY changes DESC, goodsId) AS INTEGER) AS rank, goodsId, changes FROM per_key
)
SELECT rank, goodsId, changes, changes / (SELECT n FROM total) AS share FROM ranked WHERE rank <= 10
