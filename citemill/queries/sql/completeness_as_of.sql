-- Coverage of the revisions that were current at the end of each year.
WITH years AS (
    SELECT DISTINCT year(date_revised)::INT AS as_of_year
    FROM citations WHERE date_revised IS NOT NULL
), known AS (
    SELECT * FROM citations JOIN years ON date_revised IS NULL OR year(date_revised) <= as_of_year
), articles AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (
        PARTITION BY as_of_year, pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
)
SELECT as_of_year, count(*) AS n_articles,
    count(*) FILTER (doi <> '') AS n_doi,
    count(*) FILTER (abstract <> '') AS n_abstract,
    count(*) FILTER (title <> '') AS n_title,
    count(*) FILTER (len(mesh) > 0) AS n_mesh,
    count(*) FILTER (year <> '') AS n_year
FROM articles
GROUP BY as_of_year
