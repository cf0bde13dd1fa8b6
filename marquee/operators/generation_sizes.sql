WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
)
SELECT coalesce(CAST(floor(n.birthYear / 10) AS INTEGER), 190) AS birth_decade,
       count(*) AS n_people,
       count(*) FILTER (WHERE n.nconst IN (SELECT nconst FROM credits)) AS n_actors
FROM name_basics AS n
GROUP BY 1
