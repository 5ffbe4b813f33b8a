"""DuckDB SQL equivalents of the corpus reports, covering the columns that do not depend on a model."""

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build SQL that explodes a table's ``words`` list into n-gram rows of (key, width, 0-based start, phrase)."""
    return f"""
        SELECT {key}, {width} AS width, unnest(range(len(words) - {width} + 1)) AS start,
            unnest([array_to_string(words[n + 1 : n + {width}], ' ')
                FOR n IN range(len(words) - {width} + 1)]) AS phrase
        FROM {table} WHERE {width} > 0"""


LICENSE_PHRASES = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
phrases(phrase, label, n_words) AS (
    VALUES ('gnu general public license', 'gpl', 4), ('apache license', 'apache', 2), ('cc by', 'cc-by', 2),
        ('mit license', 'mit', 2)),
places AS (
    SELECT doc_id, start, label
    FROM ({_ngrams_sql("docs, (SELECT DISTINCT n_words FROM phrases)", "doc_id", "n_words")}) JOIN phrases USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

QUALITY_COUNTS = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents),
repeated AS (SELECT * FROM ({_ngrams_sql("docs", "doc_id", "5")}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS MATERIALIZED (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width AS n_words, phrase FROM ({_ngrams_sql("items", "item_id", "least(len(words), 13)")})),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM ({_ngrams_sql("docs, (SELECT DISTINCT n_words FROM windows)", "doc_id", "n_words")}) JOIN windows USING (phrase))
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM (
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
"""


def _connected_components_sql(threshold_percent: int) -> str:
    return f"""
WITH RECURSIVE docs AS MATERIALIZED (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, phrase FROM ({_ngrams_sql("docs", "doc_id", "least(len(words), 5)")})),
sizes AS MATERIALIZED (SELECT doc_id, count(phrase) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (phrase) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= {threshold_percent} * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


JACCARD_COMPONENTS = _connected_components_sql(80)
NEAR_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_connected_components_sql(85)})"
)


def _crc32_sql(text_expr: str) -> str:
    """Build SQL that computes the CRC-32 of a string's UTF-8 bytes, one bit at a time."""
    return f"""xor(list_reduce(
        flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR byte IN regexp_extract_all(hex({text_expr}), '..')]),
        lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295), 4294967295)"""


UNIGRAM_SCORES = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, {_crc32_sql("doc_id::VARCHAR")} % 10 = 0 AS held_out,
        list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), ' end') AS tokens
    FROM documents),
tokens AS MATERIALIZED (SELECT doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

IMPORTANCE_DRAW = f"""
WITH corpus AS MATERIALIZED (SELECT doc_id, unnest({_NORMALIZED_WORDS}) AS word FROM documents),
target AS MATERIALIZED (SELECT unnest({_NORMALIZED_WORDS}) AS word FROM benchmark),
words AS MATERIALIZED (
    SELECT word, {_crc32_sql("word")} % 10000 AS bucket, sum(s) AS s, sum(t) AS t
    FROM (SELECT word, 1 AS s, 0 AS t FROM corpus UNION ALL SELECT word, 0, 1 FROM target) GROUP BY word),
gains AS MATERIALIZED (
    SELECT word, floor(1000 * ln((sum(t) OVER own + 1)::DOUBLE * (sum(s) OVER () + 10000)
        / ((sum(s) OVER own + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM words WINDOW own AS (PARTITION BY bucket)),
scores AS MATERIALIZED (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight, weight
        + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT
        AS score
    FROM documents LEFT JOIN (SELECT * FROM corpus JOIN gains USING (word)) USING (doc_id) GROUP BY doc_id),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""

BEST_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_NORMALIZED_WORDS}) AS term FROM documents) GROUP BY ALL),
lengths AS MATERIALIZED (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term),
scores AS MATERIALIZED (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_NORMALIZED_WORDS}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
