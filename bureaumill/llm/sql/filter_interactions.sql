WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS bad, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', ''),
        if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')
    ) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
        step::INTEGER AS step, filter_order[step] AS own
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *,
        coalesce(list_min([n FOR n IN range(1, 6) IF contains(fails, filter_order[n])]), 6) AS exit
    FROM (SELECT *, count(*) AS n_documents FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
        sum(if(exit > step, n_documents, 0))::BIGINT AS kept,
        sum(if(exit = step, n_documents, 0))::BIGINT AS removed,
        sum(if(exit < step AND contains(fails, own), n_documents, 0))::BIGINT AS redundant,
        sum(if(fails = own, n_documents, 0))::BIGINT AS unique_fails,
        sum(if(exit = step AND good, n_documents, 0))::BIGINT AS good_lost,
        sum(if(exit = step AND bad, n_documents, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley,
    filter_order[step] AS "filter"
FROM counted
