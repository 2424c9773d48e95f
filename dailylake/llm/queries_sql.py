"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM common JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
  WHERE 100 * common.n >= 85 * (l.n + r.n - common.n)),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
  SELECT page_id, payload, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
  FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""
