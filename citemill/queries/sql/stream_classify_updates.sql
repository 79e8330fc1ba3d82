-- Each revision of the feed judged against the staged rows.
SELECT DISTINCT u.pmid, u.source_file, u.record_no,
    CASE WHEN u.pmid NOT IN (SELECT pmid FROM citations) THEN 'new'
        WHEN EXISTS (
            FROM citations AS c
            WHERE c.pmid = u.pmid
                AND (coalesce(c.date_revised, '-infinity'), c.source_file, c.record_no)
                    >= (coalesce(u.date_revised, '-infinity'), u.source_file, u.record_no)
        ) THEN 'stale'
        ELSE 'newer' END AS verdict,
    EXISTS (
        FROM citations AS c WHERE lower(c.doi) = lower(u.doi) AND c.doi <> '' AND c.pmid <> u.pmid
    ) AS doi_conflict
FROM citation_updates AS u
