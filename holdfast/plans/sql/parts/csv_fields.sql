CASE WHEN record != '' AND regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
    list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
END
