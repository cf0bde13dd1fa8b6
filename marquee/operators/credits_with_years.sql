WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT c.tconst, c.nconst,
       CAST(coalesce(b.startYear, 2021) AS INTEGER) AS start_year,
       CAST(coalesce(b.endYear, 2021) AS INTEGER) AS end_year
FROM credits AS c JOIN title_basics AS b USING (tconst)
