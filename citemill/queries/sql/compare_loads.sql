-- The fields that each article of the all-text load has lost or gained since.
WITH earlier AS (
    SELECT pmid, [
        CASE WHEN bool_or(doi <> '') THEN 'doi' END,
        CASE WHEN bool_or(abstract <> '') THEN 'abstract' END,
        CASE WHEN bool_or(title <> '') THEN 'title' END,
        CASE WHEN bool_or(length(mesh) > 2) THEN 'mesh' END,
        CASE WHEN bool_or(year <> '') THEN 'year' END] AS fields
    FROM legacy_citations GROUP BY pmid
), later AS (
    SELECT pmid, [
        CASE WHEN bool_or(doi <> '') THEN 'doi' END,
        CASE WHEN bool_or(abstract <> '') THEN 'abstract' END,
        CASE WHEN bool_or(title <> '') THEN 'title' END,
        CASE WHEN bool_or(len(mesh) > 0) THEN 'mesh' END,
        CASE WHEN bool_or(year <> '') THEN 'year' END] AS fields
    FROM citations GROUP BY pmid
), compared AS (
    SELECT pmid,
        coalesce(array_to_string(
            list_filter(e.fields, lambda f: NOT list_contains(l.fields, f)), ','), '') AS lost,
        coalesce(array_to_string(
            list_filter(l.fields, lambda f: NOT list_contains(e.fields, f)), ','), '') AS gained
    FROM earlier AS e JOIN later AS l USING (pmid)
)
SELECT pmid,
    CASE WHEN lost IS NULL THEN 'gone' WHEN lost || gained = '' THEN 'same' ELSE 'changed' END
        AS status,
    lost, gained
FROM earlier LEFT JOIN compared USING (pmid)
