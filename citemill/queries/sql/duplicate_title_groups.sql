-- The articles that share their year and title words with another.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), titled AS (
    SELECT pmid, nullif(lower(doi), '') AS doi, year,
        regexp_extract_all(lower(title), '[\pL\pN]+') AS words
    FROM articles WHERE year <> '' AND len(words) >= 4
)
SELECT pmid, min(pmid) OVER alike AS group_pmid, count(*) OVER alike AS group_size,
    count(DISTINCT doi) OVER alike AS n_dois
FROM titled
WINDOW alike AS (PARTITION BY words, year)
QUALIFY group_size > 1
