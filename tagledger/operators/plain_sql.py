"""The queries over the stored tables and landed rows, stated in plain SQL.

Each statement states what a query returns in plain SQL (standard enough for
DuckDB), over views named after the tables.  The test suite runs them in an
independent engine and compares the results with the DataFrame operators.
"""

QUESTION_TAG_REPORT_SQL = """
SELECT l.question_id, q.title, q.slug, q.difficulty,
       string_agg(t.name, ', ' ORDER BY t.name) AS tags
FROM questions_tags l
LEFT JOIN questions q ON q.id = l.question_id
LEFT JOIN tags t ON t.id = l.tag_id
GROUP BY l.question_id, q.title, q.slug, q.difficulty
"""

REPORT_DISTINCT_TAGS_SQL = """
WITH pairs AS (SELECT DISTINCT question_id, tag_id FROM questions_tags)
SELECT l.question_id, q.title, q.slug, q.difficulty,
       string_agg(t.name, ', ' ORDER BY t.name) AS tags
FROM pairs l
LEFT JOIN questions q ON q.id = l.question_id
LEFT JOIN tags t ON t.id = l.tag_id
GROUP BY l.question_id, q.title, q.slug, q.difficulty
"""

LINK_LOOKUP_SQL = """
SELECT l.id AS link_id, l.question_id, l.tag_id, q.title, q.slug, q.difficulty, t.name
FROM questions_tags l
LEFT JOIN questions q ON q.id = l.question_id
LEFT JOIN tags t ON t.id = l.tag_id
"""

UNTAGGED_QUESTIONS_SQL = """
SELECT id, title, slug, difficulty FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM questions_tags l WHERE l.question_id = q.id)
"""

TAG_QUESTION_COUNTS_SQL = """
SELECT t.id AS tag_id, t.name,
       (SELECT count(DISTINCT l.question_id) FROM questions_tags l JOIN questions q ON q.id = l.question_id
         WHERE l.tag_id = t.id) AS questions,
       (SELECT count(*) FROM questions_tags l WHERE l.tag_id = t.id) AS link_rows
FROM tags t
"""

DIFFICULTY_TAG_MATRIX_SQL = """
SELECT l.tag_id, q.difficulty, count(DISTINCT l.question_id) AS questions
FROM questions_tags l JOIN questions q ON q.id = l.question_id JOIN tags t ON t.id = l.tag_id
GROUP BY l.tag_id, q.difficulty
"""

DUPLICATE_LINK_PAIRS_SQL = """
SELECT question_id, tag_id, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM questions_tags GROUP BY question_id, tag_id HAVING count(*) >= 2
"""

LINK_COMPACTION_SQL = """
SELECT id, question_id, tag_id, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id, tag_id ORDER BY id) AS rn FROM questions_tags
) WHERE rn = 1
"""

ORPHAN_LINKS_SQL = """
SELECT l.id, l.question_id, l.tag_id,
       l.question_id IS NOT NULL AND q.id IS NULL AS missing_question,
       l.tag_id IS NOT NULL AND t.id IS NULL AS missing_tag
FROM questions_tags l
LEFT JOIN questions q ON q.id = l.question_id
LEFT JOIN tags t ON t.id = l.tag_id
WHERE (l.question_id IS NOT NULL AND q.id IS NULL) OR (l.tag_id IS NOT NULL AND t.id IS NULL)
"""

CHECKPOINT_READ_SQL = """
SELECT coalesce((SELECT total FROM records ORDER BY created_at ASC NULLS LAST, id ASC LIMIT 1), 0)::INTEGER AS checkpoint
"""

CHECKPOINT_READ_LATEST_SQL = """
SELECT coalesce((SELECT total FROM records ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1), 0)::INTEGER AS checkpoint
"""

CHECKPOINT_HISTORY_SQL = """
SELECT id, total, created_at,
       row_number() OVER w AS seq,
       (total - lag(total) OVER w)::INTEGER AS change
FROM records WINDOW w AS (ORDER BY created_at ASC NULLS LAST, id)
"""

TAG_COOCCURRENCE_SQL = """
WITH p AS (
  SELECT DISTINCT l.question_id, l.tag_id FROM questions_tags l
  JOIN questions q ON q.id = l.question_id JOIN tags t ON t.id = l.tag_id
)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS questions
FROM p a JOIN p b ON a.question_id = b.question_id AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id
"""

DUPLICATE_PAGE_DELIVERIES_SQL = """
SELECT snapshot_id, skip, landed_at, count(*) AS copies
FROM api_responses GROUP BY snapshot_id, skip, landed_at, body HAVING count(*) >= 2
"""

LATE_LANDED_SNAPSHOTS_SQL = """
WITH s AS (SELECT snapshot_id, min(landed_at) AS first_landed, max(landed_at) AS last_landed
           FROM api_responses GROUP BY snapshot_id)
SELECT a.snapshot_id, a.first_landed, a.last_landed, count(*) AS overtaken_by
FROM s a JOIN s b ON b.snapshot_id > a.snapshot_id AND b.first_landed < a.last_landed
GROUP BY a.snapshot_id, a.first_landed, a.last_landed
"""

SLUG_TITLE_MISMATCH_SQL = """
SELECT id, title, slug, e AS expected_slug FROM (
  SELECT *, regexp_replace(regexp_replace(lower(title), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS e
  FROM questions WHERE title IS NOT NULL AND slug IS NOT NULL
) WHERE e <> '' AND e <> slug
"""

CATALOG_INTEGRITY_AUDIT_SQL = """
WITH l AS (
  SELECT l.*, q.id AS qid, t.id AS tid FROM questions_tags l
  LEFT JOIN questions q ON q.id = l.question_id LEFT JOIN tags t ON t.id = l.tag_id
), seed AS (SELECT created_at FROM records ORDER BY id LIMIT 1)
SELECT 'link_null_question' AS "check", count(*) FILTER (WHERE question_id IS NULL) AS violations FROM l
UNION ALL SELECT 'link_null_tag', count(*) FILTER (WHERE tag_id IS NULL) FROM l
UNION ALL SELECT 'link_missing_question', count(*) FILTER (WHERE question_id IS NOT NULL AND qid IS NULL) FROM l
UNION ALL SELECT 'link_missing_tag', count(*) FILTER (WHERE tag_id IS NOT NULL AND tid IS NULL) FROM l
UNION ALL SELECT 'link_repeat', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM questions_tags GROUP BY question_id, tag_id)
UNION ALL SELECT 'question_null_title', count(*) FILTER (WHERE title IS NULL) FROM questions
UNION ALL SELECT 'question_empty_title', count(*) FILTER (WHERE title = '') FROM questions
UNION ALL SELECT 'question_null_slug', count(*) FILTER (WHERE slug IS NULL) FROM questions
UNION ALL SELECT 'question_null_difficulty', count(*) FILTER (WHERE difficulty IS NULL) FROM questions
UNION ALL SELECT 'tag_null_name', count(*) FILTER (WHERE name IS NULL) FROM tags
UNION ALL SELECT 'tag_long_name', count(*) FILTER (WHERE length(rtrim(name, ' ')) > 50) FROM tags
UNION ALL SELECT 'record_before_seed', count(*) FILTER (WHERE created_at < (SELECT created_at FROM seed)) FROM records
"""

TAG_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT tag_id, count(*) AS n FROM questions_tags WHERE tag_id IS NOT NULL GROUP BY tag_id)
SELECT tag_id, n::DOUBLE AS estimated_rows FROM c WHERE n >= 0.05 * (SELECT sum(n) FROM c)
"""

CATALOG_AS_OF_SQL = """
WITH q AS (SELECT * FROM questions WHERE created_at <= TIMESTAMP '2025-06-01 00:00:00'),
     t AS (SELECT * FROM tags WHERE created_at <= TIMESTAMP '2025-06-01 00:00:00'),
     l AS (SELECT * FROM questions_tags WHERE created_at <= TIMESTAMP '2025-06-01 00:00:00')
SELECT l.question_id, q.title, q.slug, q.difficulty, string_agg(t.name, ', ' ORDER BY t.name) AS tags
FROM l LEFT JOIN q ON q.id = l.question_id LEFT JOIN t ON t.id = l.tag_id
GROUP BY l.question_id, q.title, q.slug, q.difficulty
"""

CATALOG_PUBLISH_SQL = """
WITH placed AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM questions),
     tagged AS (
  SELECT question_id, string_agg(tag_id, ',' ORDER BY tag_id) AS tag_ids
  FROM (SELECT DISTINCT question_id, tag_id FROM questions_tags WHERE tag_id IN (SELECT id FROM tags)) GROUP BY question_id)
SELECT place // 50 * 50 AS skip, (place % 50)::INTEGER AS index, id AS question_id, title, slug, difficulty, coalesce(tag_ids, '') AS tag_ids
FROM placed LEFT JOIN tagged ON question_id = id
"""

CASCADE_DELETE_QUESTIONS_SQL = """
WITH gone AS (
  SELECT TRY_CAST(regexp_extract(target_id, '^[ \\t\\n\\x0b\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\x0b\\f\\r]*$', 1) AS BIGINT) AS id
  FROM removal_requests WHERE kind = 'question'
)
SELECT id, question_id, tag_id FROM questions_tags l
WHERE l.question_id IS NULL OR l.question_id NOT IN (
  SELECT q.id FROM questions q JOIN gone g ON g.id = q.id)
"""

CASCADE_DELETE_TAGS_SQL = """
WITH gone AS (
  SELECT regexp_replace(target_id, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') AS id
  FROM removal_requests WHERE kind = 'tag'
)
SELECT id, question_id, tag_id FROM questions_tags l
WHERE l.tag_id IS NULL OR l.tag_id NOT IN (SELECT t.id FROM tags t JOIN gone g ON g.id = t.id)
"""

REMOVAL_REQUEST_APPLY_SQL = """
WITH r AS (
  SELECT request_id, kind, requested_at,
         CASE WHEN kind = 'question' THEN CAST(TRY_CAST(regexp_extract(target_id,
                '^[ \\t\\n\\x0b\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\x0b\\f\\r]*$', 1) AS BIGINT) AS VARCHAR)
              ELSE regexp_replace(target_id, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g') END AS target
  FROM removal_requests
), ranked AS (
  SELECT *, CASE WHEN target IS NOT NULL THEN
              row_number() OVER (PARTITION BY kind, target ORDER BY requested_at, request_id) END AS rk
  FROM r
), found AS (
  SELECT ranked.*,
         CASE WHEN kind = 'question' THEN EXISTS (SELECT 1 FROM questions q WHERE CAST(q.id AS VARCHAR) = target)
              ELSE EXISTS (SELECT 1 FROM tags t WHERE t.id = target) END AS present,
         CASE WHEN kind = 'question' THEN (SELECT count(*) FROM questions_tags l WHERE CAST(l.question_id AS VARCHAR) = target)
              ELSE (SELECT count(*) FROM questions_tags l WHERE l.tag_id = target) END AS n
  FROM ranked
)
SELECT request_id,
       CASE WHEN rk > 1 THEN 'duplicate' WHEN present THEN 'applied' ELSE 'not_found' END AS status,
       CASE WHEN rk > 1 THEN 0 WHEN present THEN n ELSE 0 END AS links_removed
FROM found
"""
