-- Each field of an article from its newest revision that has it.
WITH ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) AS age
    FROM citations
)
SELECT pmid,
    coalesce(arg_min(lower(doi), age) FILTER (doi <> ''), '') AS doi,
    coalesce(arg_min(year, age) FILTER (year <> ''), '') AS year,
    coalesce(arg_min(title, age) FILTER (title <> ''), '') AS title,
    coalesce(arg_min(abstract, age) FILTER (abstract <> ''), '') AS abstract,
    coalesce(arg_min(coalesce(array_to_string(mesh, '|'), ''), age) FILTER (len(mesh) > 0), '')
        AS mesh,
    coalesce(min(age) FILTER (doi <> '') > 1, false)::INT
        + coalesce(min(age) FILTER (year <> '') > 1, false)::INT
        + coalesce(min(age) FILTER (title <> '') > 1, false)::INT
        + coalesce(min(age) FILTER (abstract <> '') > 1, false)::INT
        + coalesce(min(age) FILTER (len(mesh) > 0) > 1, false)::INT AS n_recovered
FROM ranked
GROUP BY pmid
