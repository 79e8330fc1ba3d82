-- The ids, recency and flags of each article's latest revision in the feed.
WITH claims AS (
    SELECT pmid, lower(coalesce(doi, '')) AS doi, date_revised, source_file, record_no,
        coalesce(abstract <> '', false)::INT AS has_abstract,
        coalesce(title <> '', false)::INT AS has_title,
        coalesce(len(mesh) > 0, false)::INT AS has_mesh,
        coalesce(year <> '', false)::INT AS has_year
    FROM citation_updates
), latest AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY pmid
        ORDER BY date_revised DESC NULLS LAST, source_file DESC, record_no DESC) = 1
)
SELECT * FROM latest
