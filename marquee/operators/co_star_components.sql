WITH RECURSIVE credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
links AS (
    SELECT DISTINCT a.nconst AS src, b.nconst AS dst
    FROM credits AS a JOIN credits AS b ON a.tconst = b.tconst AND a.nconst <> b.nconst
),
labels(nconst, component) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst FROM credits
    UNION
    SELECT l.src, min(r.component)
    FROM labels AS r
    JOIN links AS l ON l.dst = r.nconst
    JOIN recurring.labels AS cur ON cur.nconst = l.src
    GROUP BY l.src, cur.component
    HAVING min(r.component) < cur.component
)
SELECT nconst, component FROM labels
