-- Each journal's yearly share of abstracts against that of the three years before.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), yearly AS (
    SELECT journal_issn, year::INT AS year, count(*) AS n_articles,
        count(*) FILTER (abstract <> '') AS n_abstract
    FROM articles WHERE journal_issn <> '' AND regexp_full_match(year, '[0-9]{4}')
    GROUP BY ALL
)
SELECT y.journal_issn, y.year, y.n_articles, y.n_abstract / y.n_articles AS share,
    coalesce(sum(p.n_articles), 0)::BIGINT AS n_before,
    sum(p.n_abstract) / sum(p.n_articles) AS share_before,
    y.n_articles >= 3 AND n_before >= 3
        AND 2 * y.n_abstract * n_before < sum(p.n_abstract) * y.n_articles AS dropped
FROM yearly AS y
LEFT JOIN yearly AS p
    ON p.journal_issn = y.journal_issn AND p.year BETWEEN y.year - 3 AND y.year - 1
GROUP BY y.journal_issn, y.year, y.n_articles, y.n_abstract
