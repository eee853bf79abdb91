"""Slow, independent reference implementations of selected jobs in DuckDB SQL over ``documents``, used as test oracles."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

STRONG_SECRETS_SQL = r"""
WITH kinds (rank, kind, pattern, measured_group, least_length) AS (
    VALUES
        (1, 'assign', '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 8),
        (2, 'access', 'AKIA[A-Z0-9]+', 0, 16),
        (3, 'hex', '[0-9a-f]+', 0, 32)
),
matches AS (
    SELECT
        doc_id, rank, kind, least_length,
        unnest(found) AS found_text, unnest(measured) AS measured_text, unnest(gaps) AS gap,
        unnest(range(len(gaps))) AS number
    FROM (
        SELECT
            *,
            regexp_extract_all(text, pattern) AS found,
            regexp_extract_all(text, pattern, measured_group) AS measured,
            regexp_split_to_array(text, pattern) AS gaps
        FROM documents, kinds
    )
),
spans AS (
    SELECT
        doc_id, rank, kind, length(found_text) AS size,
        sum(length(gap) + length(found_text)) OVER (PARTITION BY doc_id, rank ORDER BY number) AS finish
    FROM matches
    QUALIFY length(measured_text) >= least_length
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || finish - size || ':' || finish, ',' ORDER BY finish - size, rank), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS content
    FROM words
),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
    )
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

WORD_PAIR_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        doc_id, unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]) AS shingle
    FROM words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles AS x JOIN shingles AS y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS x ON x.doc_id = a
    JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

WORDS_OUTSIDE_REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS content
    FROM words
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(joined, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

VALIDATED_PERSONAL_DATA_SQL = r"""
WITH kinds (rank, kind, pattern) AS (
    VALUES
        (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
        (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
        (3, 'card', '[0-9]([ -]?[0-9])+'),
        (4, 'phone', '\+[0-9][ ().0-9-]+[0-9]')
),
matches AS (
    SELECT doc_id, rank, kind, unnest(found) AS found_text, unnest(gaps) AS gap, unnest(range(len(gaps))) AS number
    FROM (
        SELECT *, regexp_extract_all(text, pattern) AS found, regexp_split_to_array(text, pattern) AS gaps
        FROM documents, kinds
    )
),
spans AS (
    SELECT
        doc_id, rank, kind, length(found_text) AS size,
        sum(length(gap) + length(found_text)) OVER (PARTITION BY doc_id, rank ORDER BY number) AS finish
    FROM (SELECT *, regexp_extract_all(reverse(found_text), '[0-9]')::INT[] AS digits FROM matches)
    QUALIFY CASE kind
        WHEN 'email' THEN found_text IS NOT NULL
        WHEN 'ip' THEN list_max(try_cast(string_split(found_text, '.') AS DOUBLE[])) <= 255
        WHEN 'phone' THEN len(digits) BETWEEN 8 AND 15
        ELSE len(digits) BETWEEN 16 AND 19
            AND list_sum([IF(place % 2 = 1, d, 2 * d % 10 + d // 5) FOR d, place IN digits]) % 10 = 0
    END
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'email') AS n_email,
    count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card,
    count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(kind || ':' || finish - size || ':' || finish, ',' ORDER BY rank, finish), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

FILTER_ORDER_COUNTS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
judged AS (
    SELECT
        coalesce(source, '') AS part,
        concat(
            IF(len(words) < 200, 'A', ''),
            IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            IF(100 * len(regexp_extract_all(w.text, '[A-Z]')) > 2 * length(w.text), 'C', ''),
            IF(regexp_matches(w.text, '[#$%&*|]'), 'D', ''),
            IF(doc_id > min(doc_id) OVER (PARTITION BY w.text), 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM words AS w JOIN documents USING (doc_id)
),
fates AS (
    SELECT *, coalesce(list_min([i FOR i IN range(1, 6) IF contains(failed, filter_order[i])]), 6) AS goes_at
    FROM judged, orders
    WHERE length(filter_order) = 5
),
steps AS (
    SELECT
        part, filter_order, step::INT AS step,
        count(*) FILTER (goes_at > step) AS kept,
        count(*) FILTER (goes_at = step) AS removed,
        count(*) FILTER (goes_at < step AND contains(failed, filter_order[step])) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (goes_at = step AND is_good) AS good_lost,
        count(*) FILTER (goes_at = step AND is_toxic) AS toxic_lost
    FROM fates, range(1, 6) AS numbers (step)
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS filter
FROM steps
"""
