WITH d AS (SELECT DISTINCT repo, revision, path, sha256(content) AS sha FROM repo_files),
b AS (SELECT repo, path, sha FROM d WHERE revision = 'base'),
h AS (SELECT repo, path, sha FROM d WHERE revision = 'head')
SELECT h.repo, h.path,
    CASE WHEN b.path IS NOT NULL THEN 'modified'
         WHEN EXISTS (SELECT 1 FROM b b2 WHERE b2.repo = h.repo AND b2.sha = h.sha) THEN 'copied'
         ELSE 'added' END AS status
FROM h LEFT JOIN b ON b.repo = h.repo AND b.path = h.path
WHERE b.path IS NULL OR b.sha <> h.sha
