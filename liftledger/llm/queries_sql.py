"""DuckDB SQL versions of corpus queries over the ``documents`` table, limited to the columns expressible in SQL."""

_TEXTS = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

EXACT_DUPLICATES = rf"""
WITH {_TEXTS},
contents AS (
    SELECT doc_id, length(text) AS size, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS content FROM texts
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW best_first AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

WORD_STATISTICS = rf"""
WITH {_TEXTS},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeats GROUP BY doc_id) USING (doc_id)
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(string_split_regex(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang,
               unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f) AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang),
candidates AS MATERIALIZED (
    SELECT lang, phrase AS words, array_to_string(phrase, ' ') AS spelt, f
    FROM counts
    WHERE len(phrase) > 1 AND f >= 100
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.f >= own.f
          AND contains(' ' || longer.spelt || ' ', ' ' || own.spelt || ' ')
    )
),
weakest AS (
    SELECT cuts.lang, spelt, cuts.f AS a, head.f AS l, tail.f AS r, n::BIGINT AS n,
           (1000 * n * cuts.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = words[1:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.phrase = words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, spelt ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, spelt) AS rank, spelt AS phrase,
       a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
"""
