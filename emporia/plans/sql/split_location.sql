WITH l AS (SELECT DISTINCT location FROM ip_ranges)
SELECT location,
  CASE WHEN len(string_split(rtrim(location, '省'), '省')) >= 2 THEN string_split(rtrim(location, '省'), '省')[1] || '省'
       WHEN len(string_split(rtrim(location, '市'), '市')) >= 2 THEN string_split(rtrim(location, '市'), '市')[1] || '市'
       ELSE rtrim(location, '市') END AS province,
  CASE WHEN len(string_split(rtrim(location, '省'), '省')) >= 2 THEN string_split(rtrim(location, '省'), '省')[2]
       WHEN len(string_split(rtrim(location, '市'), '市')) >= 2 THEN string_split(rtrim(location, '市'), '市')[2]
       ELSE '' END AS city
FROM l
