-- Each revision with each rule that it breaks.
WITH checked AS (
    SELECT pmid, source_file, record_no, unnest([
        {'rule': 'doi_syntax', 'value': doi,
            'holds': regexp_full_match(doi, '10\.[0-9]{4,9}/[^\t-\r\x85\pZ]+')},
        {'rule': 'issn_format', 'value': journal_issn, 'holds': is_issn},
        {'rule': 'issn_check', 'value': journal_issn,
            'holds': NOT is_issn OR list_sum(list_transform(
                string_split(replace(journal_issn, '-', ''), ''),
                lambda digit, place: coalesce(try_cast(digit AS INT), 10) * (9 - place))) % 11 = 0},
        {'rule': 'year_range', 'value': year,
            'holds': regexp_full_match(year, '[0-9]{4}') AND year BETWEEN '1800' AND '2100'},
        {'rule': 'blank_title', 'value': title,
            'holds': regexp_matches(title, '[^\t-\r\x85\pZ]')},
        {'rule': 'blank_abstract', 'value': abstract,
            'holds': regexp_matches(abstract, '[^\t-\r\x85\pZ]')}
    ], recursive := true)
    FROM (SELECT *, regexp_full_match(journal_issn, '[0-9]{4}-[0-9]{3}[0-9X]') AS is_issn
        FROM citations)
)
SELECT DISTINCT pmid, source_file, record_no, rule, value
FROM checked WHERE value <> '' AND NOT holds
