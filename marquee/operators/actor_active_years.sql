WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT c.nconst,
       CAST(min(coalesce(b.startYear, 2021)) AS INTEGER) AS first_year,
       CAST(max(coalesce(b.endYear, 2021)) AS INTEGER) AS last_year
FROM credits AS c JOIN title_basics AS b USING (tconst)
GROUP BY c.nconst
