WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT t.tconst, b.primaryTitle AS title, t.n_credits
FROM (SELECT tconst, count(*) AS n_credits FROM credits GROUP BY tconst ORDER BY n_credits DESC, tconst LIMIT 10) AS t
LEFT JOIN title_basics AS b USING (tconst)
ORDER BY t.n_credits DESC, t.tconst
