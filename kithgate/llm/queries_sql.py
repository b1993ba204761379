"""Brute-force DuckDB reference implementations of the corpus queries."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run, lead(word, 3) OVER run, lead(word, 4) OVER run
    ) AS shingle
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS overlap
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS own ON own.doc_id = shared.doc_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * overlap >= 80 * (own.n_shingles + other.n_shingles - overlap)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.weights, item.weights)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS item ON item.vec_id != query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counted AS (
    SELECT lang, words[place : place + width - 1] AS phrase, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces), (VALUES (1), (2), (3)) AS widths(width)
    WHERE place + width - 1 <= len(words)
    GROUP BY ALL
), candidates AS (
    FROM counted WHERE len(phrase) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f FROM candidates WHERE len(phrase) = 3
), scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, c.f AS a, start.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM candidates) AS c
    JOIN counted AS start ON start.lang = c.lang AND start.phrase = c.phrase[1 : cut]
    JOIN counted AS rest ON rest.lang = c.lang AND rest.phrase = c.phrase[cut + 1 : 3]
    ANTI JOIN inside ON inside.lang = c.lang AND inside.phrase = c.phrase AND 100 * inside.f >= 50 * c.f
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(phrase) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""

DEDUPLICATED_LINES = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split
), judged AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key,
        length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
    FROM placed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id"""

_TERM = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings
), lengths AS (
    SELECT doc_id, 100 - 75 + 75 * sum(tf) * docs // terms AS m FROM postings, corpus GROUP BY doc_id, docs, terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, docs
), scored AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM} FROM (SELECT DISTINCT item_id, text FROM benchmark WHERE item_id IS NOT NULL))
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
    HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
QUALIFY rank <= 10"""
