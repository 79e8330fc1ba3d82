-- The ranges missing between the numbers of each series of stems.
WITH stems AS (
    SELECT split_part(file_name, '.', 1) AS stem FROM landing_files
    WHERE ends_with(file_name, '.xml') OR ends_with(file_name, '.xml.gz')
    UNION
    SELECT source_file FROM citations
), parts AS (
    SELECT rtrim(stem, '0123456789') AS series, stem[length(series) + 1:] AS digits FROM stems
), steps AS (
    SELECT series, digits::BIGINT AS number,
        lead(number) OVER (PARTITION BY series ORDER BY number) AS next_number
    FROM parts WHERE length(digits) BETWEEN 1 AND 18
)
SELECT series, number + 1 AS first_missing, next_number - 1 AS last_missing,
    next_number - number - 1 AS n_missing
FROM steps WHERE n_missing > 0
