"""Reference DuckDB SQL for the expected output of the corpus jobs. Not designed to scale."""

_TEXTS_CTE = r"""texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

EXACT_DUPLICATES_SQL = rf"""
WITH {_TEXTS_CTE}, contents AS (
    SELECT doc_id, length(whole) AS n_points,
        regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM texts
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH {_TEXTS_CTE}, windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS span
    FROM texts
), repeated AS (
    SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, span) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, sets AS (
    SELECT doc_id, list_distinct([
        translate(array_to_string(words[i : i + 3], ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

RANKED_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS piece
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([piece[i : i + k - 1] FOR i IN range(1, len(piece) - k + 2)]) AS words
        FROM pieces, range(1, 5) AS lengths(k)
    ) GROUP BY ALL
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 30
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates AS own
    WHERE NOT EXISTS (
        FROM candidates AS longer WHERE longer.lang = own.lang AND longer.phrase != own.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
            AND 100 * longer.a >= 80 * own.a
    )
), scored AS (
    SELECT cuts.lang, phrase, a, head.f AS l, rest.f AS r,
        CAST(2000000 * CAST(a AS HUGEINT) // (l + r) AS BIGINT) AS score
    FROM cuts JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
        JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
), totals AS (SELECT lang, CAST(sum(len(piece)) AS BIGINT) AS n FROM pieces GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000"""

SPELLING_VARIANTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), patterns AS (
    SELECT word, n, unnest([
        word[:i - 1] || '?' || word[i + skipped:] FOR i IN range(1, length(word) + 2 - skipped)
    ]) AS pattern
    FROM words, range(2) AS edits(skipped)
), near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM patterns AS a JOIN patterns AS b USING (pattern) WHERE a.word != b.word
), forms AS (
    SELECT word, n, count(other) AS n_near, max(other_n) FILTER (other_n >= 5 * n) AS form_n,
        first(other ORDER BY other_n DESC, other) FILTER (other_n >= 5 * n) AS form
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
), reached(word, root, root_n) AS (
    SELECT word, word, n FROM forms
    UNION ALL
    SELECT reached.word, form, form_n FROM reached JOIN forms ON root = forms.word AND form_n > 0
), roots AS (SELECT word, arg_max(root, root_n) AS root FROM reached GROUP BY word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""

CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM joined"""
