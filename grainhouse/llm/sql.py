"""DuckDB reference implementations of the corpus queries expressible in SQL, over views named after the tables.

The tests compare them with the Spark jobs. Unlike those jobs, they enumerate every window and pair by brute force.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_BASE32_DIGITS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'"

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
described AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS response, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [{_BASE32_DIGITS}[('0b' || bits[place:place + 4])::INT + 1] FOR place IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM described"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, {_WORD_PATTERN}) AS words
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle FROM texts
),
shingles AS (SELECT DISTINCT * FROM triples),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS reachable FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = reachable
)
SELECT doc_id, size AS n_shingles, min(reachable) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""

# Covers the counts and base rules of `quality_rule_verdicts`; the calibrated verdict has no SQL equivalent.
BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM placed QUALIFY len(run) = 8
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated),
repeats AS (SELECT doc_id, count(DISTINCT place) AS places FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""
