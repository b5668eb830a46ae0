WITH cart AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.goodsId') AS goodsId, json_extract_string(value, '$.userId') AS userId, CASE WHEN json_type(value, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) WHEN json_type(value, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.count'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) END AS count,
    json_extract_string(value, '$.guid') AS guid,
    CASE WHEN json_type(value, '$.addTime') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT)
         WHEN json_type(value, '$.addTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.addTime'), '[0-9]+') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT) END AS addTime,
    json_extract_string(value, '$.ip') AS ip
  FROM cart_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), cart_events AS (SELECT * FROM cart WHERE addTime IS NOT NULL), rev AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.userId') AS userId, json_extract_string(value, '$.userName') AS userName, json_extract_string(value, '$.orderGoodsId') AS orderGoodsId,
    CASE WHEN json_type(value, '$.starScore') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.starScore') AS INTEGER) WHEN json_type(value, '$.starScore') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.starScore'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.starScore') AS INTEGER) END AS starScore, json_extract_string(value, '$.comments') AS comments, json_extract_string(value, '$.assetsViedoJSON') AS assetsViedoJSON,
    json_extract_string(value, '$.goodsId') AS goodsId, CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) WHEN json_type(value, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.timestamp'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) END AS timestamp
  FROM review_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), review_events AS (SELECT * FROM rev WHERE starScore IS NOT NULL AND timestamp IS NOT NULL)
SELECT 'cart' AS source, msg_id, value, 'x' AS reason FROM cart_msgs WHERE msg_id NOT IN (SELECT msg_id FROM cart_events)
UNION ALL
SELECT 'review', msg_id, value, 'x' FROM review_msgs WHERE msg_id NOT IN (SELECT msg_id FROM review_events)
