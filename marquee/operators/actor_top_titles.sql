WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL),
ranked_hits AS (
    SELECT c.tconst, c.nconst, r.rating,
           row_number() OVER (PARTITION BY c.nconst ORDER BY r.rating DESC, c.tconst) AS rn
    FROM credits AS c JOIN rated AS r USING (tconst)
),
hits AS (
    SELECT nconst, list(struct_pack(tconst := tconst, rating := rating) ORDER BY rn) AS hits
    FROM ranked_hits WHERE rn <= 10 GROUP BY nconst
)
SELECT nconst, hits FROM hits
