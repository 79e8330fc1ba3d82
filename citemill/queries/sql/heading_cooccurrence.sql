-- The pairs of headings that share at least three articles, with their lift.
WITH articles AS (
    SELECT * FROM citations
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
), uses AS (
    SELECT pmid, unnest(list_distinct(list_filter(mesh, lambda item: item <> ''))) AS heading
    FROM articles
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY heading) AS n FROM uses
)
SELECT a.heading AS heading_a, b.heading AS heading_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT pmid) FROM uses) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.pmid = b.pmid AND a.heading < b.heading
GROUP BY a.heading, b.heading, a.n, b.n
HAVING count(*) >= 3
