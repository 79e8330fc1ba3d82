-- The articles, journals, years and commonest heading of each substance.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), mentions AS (
    SELECT DISTINCT pmid, upper(id) AS substance, journal_issn,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year::INT END AS year,
        list_distinct(list_filter(mesh, lambda item: item <> '')) AS headings
    FROM (SELECT *, unnest(chemical) AS id FROM articles) WHERE id <> ''
), companions AS (
    SELECT substance, heading, count(*) AS n
    FROM (SELECT substance, unnest(headings) AS heading FROM mentions)
    GROUP BY substance, heading
    QUALIFY row_number() OVER (PARTITION BY substance ORDER BY n DESC, heading) = 1
)
SELECT substance, count(DISTINCT pmid) AS n_articles,
    count(DISTINCT nullif(journal_issn, '')) AS n_journals,
    min(year) AS first_year, max(year) AS last_year,
    heading AS top_heading, coalesce(n, 0) AS n_top_heading
FROM mentions LEFT JOIN companions USING (substance)
GROUP BY substance, heading, n
