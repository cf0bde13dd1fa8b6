WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
counts AS (SELECT nconst, count(*) AS n_titles FROM credits GROUP BY nconst),
people AS (
    SELECT n.nconst, n.primaryName AS name,
           coalesce(CAST(floor(n.birthYear / 10) AS INTEGER), 190) AS birth_decade, c.n_titles
    FROM name_basics AS n JOIN counts AS c USING (nconst)
),
ranked_people AS (
    SELECT *, row_number() OVER (PARTITION BY birth_decade ORDER BY n_titles DESC, nconst) AS rn
    FROM people
),
generation AS (
    SELECT birth_decade,
           list(struct_pack(name := name, n_titles := n_titles) ORDER BY rn) AS generation
    FROM ranked_people WHERE rn <= 10 GROUP BY birth_decade
)
SELECT n.nconst, g.generation
FROM name_basics AS n
JOIN generation AS g ON g.birth_decade = coalesce(CAST(floor(n.birthYear / 10) AS INTEGER), 190)
