WITH RECURSIVE credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
links AS (
    SELECT DISTINCT a.nconst AS src, b.nconst AS dst
    FROM credits AS a JOIN credits AS b ON a.tconst = b.tconst AND a.nconst <> b.nconst
),
source AS (
    SELECT nconst FROM (SELECT nconst, count(*) AS n FROM credits GROUP BY nconst)
    ORDER BY n DESC, nconst LIMIT 1
),
bfs(nconst, hops) USING KEY (nconst) AS (
    SELECT nconst, 0 FROM source
    UNION
    SELECT l.dst, min(b.hops) + 1
    FROM bfs AS b JOIN links AS l ON l.src = b.nconst
    WHERE l.dst NOT IN (SELECT nconst FROM recurring.bfs)
    GROUP BY l.dst
)
SELECT nconst, CAST(hops AS INTEGER) AS hops FROM bfs
