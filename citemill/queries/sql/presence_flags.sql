-- The ids, recency and flags of every staged row.
SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file,
    coalesce(abstract <> '', false)::INT AS has_abstract,
    coalesce(title <> '', false)::INT AS has_title,
    coalesce(len(mesh) > 0, false)::INT AS has_mesh,
    coalesce(year <> '', false)::INT AS has_year
FROM citations
