WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
counts AS (SELECT nconst, count(*) AS n_titles FROM credits GROUP BY nconst),
people AS (
    SELECT n.nconst, n.primaryName AS name,
           coalesce(CAST(floor(n.birthYear / 10) AS INTEGER), 190) AS birth_decade, c.n_titles
    FROM name_basics AS n JOIN counts AS c USING (nconst)
)
SELECT nconst, name, birth_decade, n_titles FROM people
