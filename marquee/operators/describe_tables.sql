SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'VARCHAR[]' THEN 'array<string>'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('title_basics', 'title_ratings', 'title_principals', 'name_basics')
