WITH m AS (
  SELECT regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$', ['u', 'ip', 'l', 't', 'meth', 'url', 'proto', 'st', 'by', 'ref', 'ag', 'ck', 'ad']) AS f
  FROM access_lines WHERE regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$')
), parsed AS (
  SELECT f.u AS f_user, f.ip AS ip, f.t AS requestTime, f.meth AS requestMethod, f.url AS requestUrl,
         f.proto AS requestProtocol, CAST(f.st AS INTEGER) AS responseStatus, f.by AS f_bytes, f.ref AS f_ref,
         f.ag AS f_agent, CAST(try_strptime(f.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS utc
  FROM m
), rows AS (
  SELECT CASE WHEN f_user <> '-' THEN f_user END AS uid, ip, requestTime, requestMethod, requestUrl, requestProtocol,
    responseStatus, CASE WHEN f_bytes = '-' THEN '0' ELSE f_bytes END AS responseBodyBytes,
    CASE WHEN f_ref <> '-' THEN f_ref END AS referer, CASE WHEN f_agent <> '-' THEN f_agent END AS userAgent,
    CASE WHEN f_ref <> '-' THEN nullif(regexp_extract(f_ref, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1), '') END AS referDomain,
    utc, strftime(utc, '%Y-%m-%d %H:%M:%S') AS requestDateTime
  FROM parsed WHERE utc IS NOT NULL
)
SELECT uid, ip, requestTime, requestMethod, requestUrl, requestProtocol, responseStatus, responseBodyBytes, referer,
  userAgent, referDomain FROM rows
