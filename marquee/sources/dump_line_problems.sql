WITH d AS (
    SELECT dump, file_no, line_no, line, string_split(line, chr(9)) AS f
    FROM dump_lines WHERE line_no > 0
)
SELECT dump, file_no, line_no, problem FROM (
    SELECT dump, file_no, line_no,
           CASE WHEN line = '' THEN 'blank'
                WHEN len(f) <> CASE dump WHEN 'basics' THEN 9 WHEN 'ratings' THEN 3 WHEN 'principals' THEN 6 WHEN 'name' THEN 6 END
                    THEN 'field_count'
                WHEN dump = 'basics' AND ((nullif(f[5], '\N') IS NOT NULL AND CASE WHEN lower(nullif(f[5], '\N')) IN ('true', '1') THEN true WHEN lower(nullif(f[5], '\N')) IN ('false', '0') THEN false END IS NULL) OR (nullif(f[6], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[6], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL) OR (nullif(f[7], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[7], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL) OR (nullif(f[8], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[8], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL)) THEN 'bad_value'
                WHEN dump = 'ratings' AND ((nullif(f[2], '\N') IS NOT NULL AND CASE WHEN regexp_matches(nullif(f[2], '\N'), '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$') THEN TRY_CAST(trim(nullif(f[2], '\N')) AS DECIMAL(10,1)) END IS NULL) OR (nullif(f[3], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[3], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL)) THEN 'bad_value'
                WHEN dump = 'principals' AND ((nullif(f[2], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[2], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL)) THEN 'bad_value'
                WHEN dump = 'name' AND ((nullif(f[3], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[3], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL) OR (nullif(f[4], '\N') IS NOT NULL AND TRY_CAST(nullif(regexp_extract(nullif(f[4], '\N'), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL)) THEN 'bad_value'
           END AS problem
    FROM d
) WHERE problem IS NOT NULL
