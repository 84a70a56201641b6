"""DuckDB SQL reference implementations of some of the predefined corpus queries."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_SQL = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, text, {_WORDS_SQL.format("text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_WORDS_SQL.format("line")}) > 0] AS lines
    FROM {_TEXTS_SQL}
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
), measured AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = split.doc_id)
            AS n_repeat_words,
        length(regexp_replace(text, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
        len([word FOR word IN words IF word ~ '[^a-z]*[A-Z][^a-z]*']) AS n_capital_words
    FROM split
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 5 * n_symbols <= n_words
        AND 5 * n_letters >= 2 * word_chars
        AND 2 * n_capital_words <= n_words
        AND 2 * (length(text) - length(replace(text, '!', ''))) <= n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM measured
"""

UNIGRAM_BASE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_SQL)}, ' ')) AS token FROM {_TEXTS_SQL}
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE list_contains($training, doc_id) GROUP BY token
)
SELECT doc_id, NOT list_contains($training, doc_id) AS held_out,
    count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
