"""DuckDB SQL reference implementations of the corpus jobs, used by the tests.

The queries favour clear correctness over speed. Columns that depend on a model or on seeded
sampling are omitted.
"""

_LOWERED = "translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONVERSATION_DIGESTS = """
WITH joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn, role, text) AS turns,
        string_agg(if(role = 'assistant', ifnull(text, ''), ''), '' ORDER BY turn, role, text) loss
    FROM conversations
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(turns) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_SPACED_WORDS}) AS size FROM documents)
"""

LICENSE_MENTIONS = f"""
WITH phrases(phrase, label) AS (
    VALUES
        (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
),
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
places AS (
    SELECT
        doc_id,
        unnest(range(len(words))) AS word,
        unnest([words[i + 1 : i + 4] FOR i IN range(len(words))]) AS onward
    FROM texts
),
mentions AS (SELECT * FROM places JOIN phrases ON onward[: len(phrase)] = phrase)
SELECT
    doc_id, len(words) AS n_words, count(word) AS n_base,
    min(word) AS first_word, max(word) AS last_word,
    ifnull(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
),
windows AS (
    SELECT
        item,
        width,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
    WHERE width > 0
),
places AS (
    SELECT
        doc_id,
        width,
        unnest(range(len(words))) AS word,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words))]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(word, word + width)) AS word
    FROM places JOIN windows USING (width, run)
)
SELECT
    doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id,
    (SELECT count(*) FROM links WHERE one = reached.doc_id AND links.other != one) AS n_links
FROM reached
GROUP BY doc_id
"""

# DuckDB has no CRC-32, so the held-out doc_ids are read from the `held_out` table.
UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT
        doc_id,
        doc_id IN (SELECT doc_id FROM held_out) AS held_out,
        unnest(list_append({_SPACED_WORDS}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((ifnull(c, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER best::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(ifnull(text, '')) AS data FROM documents),
places AS (
    SELECT
        doc_id,
        unnest(range(octet_length(data))) AS place,
        unnest([data[i + 1 : i + 100] FOR i IN range(octet_length(data))]) AS onward
    FROM texts
),
judged AS (
    SELECT
        doc_id, place, hex(onward[1:1]) AS byte,
        octet_length(onward) = 100
            AND row_number() OVER (PARTITION BY onward ORDER BY doc_id, place) > 1 AS repeats
    FROM places
),
marked AS (
    SELECT
        *,
        bool_or(repeats) OVER (in_order ROWS 99 PRECEDING) AS removed,
        bool_or(repeats) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
    sha256(unhex(ifnull(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
