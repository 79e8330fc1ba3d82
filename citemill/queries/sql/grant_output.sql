-- The articles that acknowledge each grant, across its spellings.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), mentions AS (
    SELECT pmid, unnest(grants) AS spelling,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INT END AS year_number,
        doi <> '' AND abstract <> '' AND title <> '' AND len(mesh) > 0 AND year <> '' AS complete
    FROM articles
)
SELECT replace(replace(upper(spelling), ' ', ''), '-', '') AS grant_key,
    count(DISTINCT pmid) AS n_articles, count(DISTINCT spelling) AS n_spellings,
    count(DISTINCT pmid) FILTER (complete) AS n_complete,
    min(year_number) AS first_year, max(year_number) AS last_year
FROM mentions WHERE grant_key <> ''
GROUP BY grant_key
