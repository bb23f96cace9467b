SELECT file_name, min(record_no) AS header_no,
       [lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))
        FOR name IN string_split(ltrim(arg_min(record_text, record_no), chr(65279)), ',')] AS names
FROM release_records
GROUP BY file_name
