"""DuckDB reference SQL for the corpus queries, limited to output that does not depend on a model or random sampling."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(10, len(words)) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
    FROM items WHERE n > 0),
doc_windows AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS first_word,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
    FROM docs JOIN (SELECT DISTINCT n FROM item_windows) ON n <= len(words)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM doc_windows JOIN item_windows USING (n, run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""

LICENSE_MENTIONS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
mentions AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public' AND lead(word, 2) OVER onward = 'license'
        THEN 'gpl' END AS family
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY family IS NOT NULL)
SELECT doc_id, n_words, count(family) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents),
cut AS (
    SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(lines[1:a], ''), '') AS head,
           coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(lines[b + 1:], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
                        FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           [filter_order[i] FOR i IN range(1, step)] AS earlier
    FROM (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders WHERE length(filter_order) = 5)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, list_distinct([
        if(len(words) < 100, 'A', NULL), if(100 * len(list_distinct(words)) < 80 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', NULL),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)]) AS failed
    FROM texts),
kinds AS (
    SELECT part, failed, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic, count(*) AS n
    FROM judged GROUP BY 1, 2, 3, 4),
fates AS (SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone FROM kinds, steps),
counted AS (
    SELECT part, filter_order, step, sum(if(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(failed = [letter], n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT is_gone AND is_good, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT is_gone AND is_toxic, n, 0))::BIGINT AS toxic_lost, letter
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM counted
"""
