-- Coverage per journal, ranked by incomplete articles.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), journals AS (
    SELECT coalesce(journal_issn, '') AS issn, count(*) AS n_articles,
        count(*) FILTER (doi <> '') AS n_doi,
        count(*) FILTER (abstract <> '') AS n_abstract,
        count(*) FILTER (title <> '') AS n_title,
        count(*) FILTER (len(mesh) > 0) AS n_mesh,
        count(*) FILTER (year <> '') AS n_year,
        count(*) - count(*) FILTER (
            doi <> '' AND abstract <> '' AND title <> '' AND len(mesh) > 0 AND year <> ''
        ) AS n_incomplete
    FROM articles GROUP BY issn
), names AS (
    SELECT coalesce(journal_issn, '') AS issn, journal_title
    FROM articles WHERE journal_title <> ''
    GROUP BY issn, journal_title
    QUALIFY row_number() OVER (PARTITION BY issn ORDER BY count(*) DESC, journal_title) = 1
)
SELECT issn AS journal_issn, coalesce(journal_title, '') AS journal_title,
    journals.* EXCLUDE (issn), rank() OVER (ORDER BY n_incomplete DESC) AS gap_rank
FROM journals LEFT JOIN names USING (issn)
