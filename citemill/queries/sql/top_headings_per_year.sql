-- The ten most used headings of each publication year.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), uses AS (
    SELECT pmid, year::INT AS year,
        unnest(list_distinct(list_filter(mesh, lambda item: item <> ''))) AS heading
    FROM articles WHERE regexp_full_match(year, '[0-9]{4}')
), totals AS (
    SELECT year, count(DISTINCT pmid) AS n_indexed FROM uses GROUP BY year
)
SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, heading))::INT AS position,
    heading, count(*) AS n_articles, count(*) / n_indexed AS share
FROM uses JOIN totals USING (year)
GROUP BY year, heading, n_indexed
QUALIFY position <= 10
