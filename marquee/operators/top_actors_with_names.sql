WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
counts AS (SELECT nconst, count(*) AS n_titles FROM credits GROUP BY nconst)
SELECT t.nconst, n.primaryName AS name, t.n_titles
FROM (SELECT nconst, n_titles FROM counts ORDER BY n_titles DESC, nconst LIMIT 10) AS t
LEFT JOIN name_basics AS n USING (nconst)
ORDER BY t.n_titles DESC, t.nconst
