-- Counts every phrase of up to four words, without any bound.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 5) AS sizes (size)
    )
    GROUP BY ALL
    HAVING a >= 30
),
absorbed AS (
    SELECT lang, words
    FROM counts JOIN (
        SELECT lang, words[i:j] AS words, a AS longer
        FROM counts, range(1, 5) AS starts (i), range(1, 5) AS ends (j)
        WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    ) USING (lang, words)
    WHERE 100 * longer::HUGEINT >= 80 * a::HUGEINT
),
scored AS (
    SELECT
        whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a, first.a AS l, rest.a AS r,
        (2000000 * whole.a::HUGEINT // (first.a + rest.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts ANTI JOIN absorbed USING (lang, words)) AS whole
    JOIN counts AS first ON first.lang = whole.lang AND first.words = whole.words[:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
