WITH t AS (
  SELECT DISTINCT substr(line, instr(line, '[') + 1, instr(substr(line, instr(line, '[') + 1), ']') - 1) AS time_text
  FROM access_lines WHERE instr(line, '[') > 0 AND instr(substr(line, instr(line, '[') + 1), ']') > 0
), p AS (SELECT time_text, CAST(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS utc FROM t
         WHERE true)
SELECT time_text,
  CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN strftime(utc, '%Y-%m-%d %H:%M:%S') END AS utc,
  CASE WHEN regexp_full_match(time_text, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') THEN strftime(utc + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') END AS shanghai
FROM p
