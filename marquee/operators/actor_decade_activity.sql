WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT c.nconst, b.startYear - b.startYear % 10 AS decade, count(*) AS n_credits
FROM credits AS c JOIN title_basics AS b USING (tconst)
WHERE b.startYear IS NOT NULL
GROUP BY 1, 2
