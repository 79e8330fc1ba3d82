-- The distinct revisions of each day of sending, and their coverage.
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_day, count(*) AS n_revisions,
    count(*) FILTER (doi <> '') AS n_doi,
    count(*) FILTER (abstract <> '') AS n_abstract,
    count(*) FILTER (title <> '') AS n_title,
    count(*) FILTER (len(mesh) > 0) AS n_mesh,
    count(*) FILTER (year <> '') AS n_year,
    count(*) FILTER ((sent_at AT TIME ZONE 'UTC')::DATE - date_revised > 30) AS n_old
FROM (SELECT DISTINCT * FROM citation_updates)
GROUP BY sent_day
