WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
), ledger AS (
    SELECT doc_id,
           len(words) AS n_words,
           coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*\x24%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           (n_words < 10)::BIGINT
           + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * len(lines))::BIGINT
           + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
           + 32 * (100 * len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) > 40 * n_words)::BIGINT
           + 64 * (2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars)::BIGINT
           + 128 * (10 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•]\s')]) > 9 * len(lines))::BIGINT
           + 256 * (10 * len([l FOR l IN lines IF regexp_matches(l, '(\.{3}|…)[ \t\r]*\z')]) > 3 * len(lines))::BIGINT
           + 512 * regexp_matches(body, '[Ll]orem [Ii]psum')::BIGINT AS failures
    FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 <> 0 AS base_failed, failures = 0 AS kept, failures, 2 AS policy_version
FROM ledger
