-- The commonest ISSN of a journal's name, for the articles that give only the name.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), named AS (
    SELECT pmid, coalesce(journal_issn, '') AS issn,
        regexp_extract_all(lower(journal_title), '[\pL\pN]+') AS name
    FROM articles WHERE len(name) > 0
), usual AS (
    SELECT name, issn AS recovered_issn, count(*) AS n_supporting,
        count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
    FROM named WHERE issn <> ''
    GROUP BY name, issn
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, issn) = 1
)
SELECT pmid, recovered_issn, n_supporting, share FROM named JOIN usual USING (name) WHERE issn = ''
