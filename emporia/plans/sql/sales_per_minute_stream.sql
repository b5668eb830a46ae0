WITH t AS (
  SELECT DISTINCT seq, executeTime,
    CASE WHEN regexp_full_match(columns['ogId'], '-?[0-9]+') THEN try_cast(columns['ogId'] AS BIGINT) END AS ogId, CASE WHEN regexp_full_match(columns['orderId'], '-?[0-9]+') THEN try_cast(columns['orderId'] AS BIGINT) END AS orderId, CASE WHEN regexp_full_match(columns['goodsId'], '-?[0-9]+') THEN try_cast(columns['goodsId'] AS BIGINT) END AS goodsId,
    CASE WHEN regexp_full_match(columns['goodsNum'], '-?[0-9]+') THEN try_cast(columns['goodsNum'] AS BIGINT) END AS goodsNum, CASE WHEN regexp_full_match(columns['goodsPrice'], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN try_cast(trim(columns['goodsPrice']) AS DOUBLE) END AS goodsPrice
  FROM row_changes WHERE tableName = 'order_goods' AND eventType = 'insert'
)
SELECT date_trunc('minute', executeTime) AS minute, count(*) AS lines, sum(goodsNum) AS units,
       sum(goodsNum * goodsPrice) AS revenue
FROM t WHERE ogId IS NOT NULL AND orderId IS NOT NULL AND goodsId IS NOT NULL AND goodsNum IS NOT NULL AND goodsPrice IS NOT NULL
GROUP BY 1
