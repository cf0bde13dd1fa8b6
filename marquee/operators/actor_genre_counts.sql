WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT nconst, genre, count(*) AS n_credits
FROM (SELECT c.nconst, unnest(b.genres) AS genre FROM credits AS c JOIN title_basics AS b USING (tconst))
GROUP BY nconst, genre
