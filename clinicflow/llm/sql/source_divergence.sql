WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), uses AS (
    SELECT doc_id, lang, source,
           translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
), known AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source, false AS whole FROM docs
    UNION ALL
    SELECT DISTINCT lang, '', true FROM docs
), counted AS (
    SELECT lang, source, false AS whole, term, count(*) AS c FROM uses JOIN kept USING (lang, term) GROUP BY ALL
    UNION ALL
    SELECT lang, '', true, term, count(*) FROM uses JOIN kept USING (lang, term) GROUP BY ALL
), shares AS (
    SELECT g.lang, g.source, g.whole, k.term, coalesce(c.c, 0) AS c,
           1 + (1000000000 * (coalesce(c.c, 0) + 2)::HUGEINT)
             // (coalesce(sum(c.c) OVER (PARTITION BY g.lang, g.source, g.whole), 0) + 2 * n.v) AS p
    FROM groups g JOIN kept k USING (lang) JOIN known n USING (lang)
    LEFT JOIN counted c ON c.lang = g.lang AND c.source = g.source AND c.whole = g.whole AND c.term = k.term
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    WHERE NOT a.whole AND NOT b.whole GROUP BY ALL
), every_pair AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source AND NOT a.whole AND NOT b.whole
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
), overused AS (
    SELECT a.lang, a.source, 'term' AS part, a.term AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND b.whole
    WHERE NOT a.whole AND a.c > 0 AND a.p > b.p
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM every_pair UNION ALL SELECT * FROM overused)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
