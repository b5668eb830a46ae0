WITH cart AS (
  SELECT msg_id, ts, value, json_extract_string(value, '$.goodsId') AS goodsId, json_extract_string(value, '$.userId') AS userId, CASE WHEN json_type(value, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) WHEN json_type(value, '$.count') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.count'), '-?[0-9]+') THEN try_cast(json_extract_string(value, '$.count') AS INTEGER) END AS count,
    json_extract_string(value, '$.guid') AS guid,
    CASE WHEN json_type(value, '$.addTime') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT)
         WHEN json_type(value, '$.addTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.addTime'), '[0-9]+') THEN try_cast(json_extract_string(value, '$.addTime') AS BIGINT) END AS addTime,
    json_extract_string(value, '$.ip') AS ip
  FROM cart_msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND starts_with(trim(value), '{') AND ends_with(trim(value), '}')
), cart_events AS (SELECT * FROM cart WHERE addTime IS NOT NULL)
SELECT msg_id, ts, goodsId, userId, count, guid, addTime, ip FROM cart_events
