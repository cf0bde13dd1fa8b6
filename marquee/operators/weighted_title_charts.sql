WITH rated AS (
    SELECT titleType, tconst, primaryTitle, averageRating, numVotes,
           CAST(averageRating * 10 AS HUGEINT) AS tenths, CAST(numVotes AS HUGEINT) AS v
    FROM title_basics JOIN title_ratings USING (tconst)
    WHERE averageRating IS NOT NULL AND numVotes >= 0
),
means AS (SELECT titleType AS type, count(*) AS n, CAST(sum(tenths) AS HUGEINT) AS total FROM rated GROUP BY titleType),
scored AS (
    SELECT *, (200000 * (v * tenths * n + 25000 * total) + n * (v + 25000)) // (2 * n * (v + 25000)) AS millionths
    FROM rated JOIN means ON titleType IS NOT DISTINCT FROM type
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY titleType ORDER BY millionths DESC, tconst) AS position FROM scored
)
SELECT titleType AS title_type, CAST(position AS INT) AS position, tconst, primaryTitle AS title,
       averageRating AS rating, numVotes AS votes, CAST(millionths AS DOUBLE) / 1e6 AS score
FROM ranked WHERE position <= 250
