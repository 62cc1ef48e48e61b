-- What queries.repeated_passages returns, in DuckDB's dialect, for documents with distinct ids.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
        FROM placed
    )
    WHERE len(run) = 35
    QUALIFY count(*) OVER (PARTITION BY array_to_string(run, ' ')) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM placed
    ANTI JOIN (SELECT doc_id, place + unnest(range(35)) AS place FROM repeated) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
