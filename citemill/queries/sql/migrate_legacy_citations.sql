-- The all-text rows with real dates, and the items of their printed lists.
WITH legacy AS (
    SELECT *, string_split(date_revised, '-') AS parts,
        $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$ AS quoted
    FROM legacy_citations
)
SELECT pmid, doi,
    CASE WHEN regexp_full_match(date_revised, '[0-9]{4}(-[0-9]{0,2}){2}')
            AND parts[1] <> '0000'
        THEN try_cast(array_to_string([if(part = '', '1', part) FOR part IN parts], '-') AS DATE)
        END AS date_revised,
    year, journal_issn, if(journal_title = 'None', '', journal_title) AS journal_title,
    title, abstract,
    coalesce(array_to_string([
        regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g')
        FOR item IN regexp_extract_all(grants, quoted) IF length(item) > 2], '|'), '') AS grants,
    coalesce(array_to_string([
        regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g')
        FOR item IN regexp_extract_all(mesh, quoted) IF length(item) > 2], '|'), '') AS mesh,
    coalesce(array_to_string([
        regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g')
        FOR item IN regexp_extract_all(chemical, quoted) IF length(item) > 2], '|'), '') AS chemical,
    source_file
FROM legacy
