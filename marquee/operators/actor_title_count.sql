WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
counts AS (SELECT nconst, count(*) AS n_titles FROM credits GROUP BY nconst)
SELECT nconst, n_titles FROM counts
