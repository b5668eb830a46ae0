SELECT line, log_file FROM access_lines
WHERE NOT (regexp_matches(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$')
           AND try_strptime(regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) (\S+) "([^"]*)" "([^"]*)"(?: "([^"]*)" "([^"]*)")?$', 4), '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)
