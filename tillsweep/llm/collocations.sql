WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM split, range(1, 5) lengths(size)
), frequent AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), nested AS (
    SELECT lang, words[i:j] AS words, max(f) AS longer
    FROM frequent, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, k, words[:k] AS head, words[k + 1:] AS tail
    FROM frequent LEFT JOIN nested USING (lang, words), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, h.f AS l, t.f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN frequent h ON h.lang = c.lang AND h.words = head
    JOIN frequent t ON t.lang = c.lang AND t.words = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
