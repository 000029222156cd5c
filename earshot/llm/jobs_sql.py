"""DuckDB reference queries for the corpus jobs that have exact results."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda place: array_to_string(words[place:place + 3], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT source, target
    FROM overlapping JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other_id = source
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERM = rf"unnest(regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BEST_MATCHING_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERM} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_words FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
), norms AS (
    SELECT doc_id, 25 + 75 * sum(tf) * n_docs // n_words AS m
    FROM postings, corpus GROUP BY doc_id, n_docs, n_words
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWER_CASE}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces), range(1, 5) t(size)
    WHERE place + size - 1 <= len(words) GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), held AS (
    SELECT lang, words[place:place + size - 1] AS words, max(f) AS longer
    FROM counts, range(1, 4) s(place), range(2, 4) t(size)
    WHERE size < len(words) AND place + size - 1 <= len(words) GROUP BY ALL
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts LEFT JOIN held USING (lang, words) WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
