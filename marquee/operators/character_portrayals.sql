WITH credits AS (
    SELECT nconst, tconst, CASE WHEN json_valid(characters) THEN CAST(characters AS JSON) END AS roles
    FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
lists AS (
    SELECT nconst, tconst, roles FROM credits
    WHERE json_type(roles) = 'ARRAY' AND len(list_filter(json_type(roles, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
),
named AS (SELECT nconst, tconst, unnest(json_extract_string(roles, '$[*]')) AS "character" FROM lists)
SELECT "character", count(DISTINCT nconst) AS n_performers, count(DISTINCT tconst) AS n_titles
FROM named GROUP BY "character"
