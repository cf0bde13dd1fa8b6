SELECT 'title_basics' AS table_name, count(*) AS n_rows FROM title_basics
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'name_basics', count(*) FROM name_basics
