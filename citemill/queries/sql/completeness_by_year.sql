-- Coverage of all articles per publication year.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
)
SELECT coalesce(year, '') AS year, count(*) AS n_articles,
    count(*) FILTER (doi <> '') AS n_doi,
    count(*) FILTER (abstract <> '') AS n_abstract,
    count(*) FILTER (title <> '') AS n_title,
    count(*) FILTER (len(mesh) > 0) AS n_mesh,
    count(*) FILTER (doi <> '' AND abstract <> '' AND title <> '' AND len(mesh) > 0) / count(*)
        AS share_complete
FROM articles
GROUP BY coalesce(year, '')
