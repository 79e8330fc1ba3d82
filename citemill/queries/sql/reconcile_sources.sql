-- Input stems with and without a staged entry, and outputs without an input.
WITH inputs AS (
    SELECT DISTINCT split_part(file_name, '.', 1) AS stem FROM landing_files
    WHERE ends_with(file_name, '.xml') OR ends_with(file_name, '.xml.gz')
), entries AS (
    SELECT split_part(file_name, '.', 1) AS stem, file_name FROM staged_files
)
SELECT (SELECT count(*) FROM inputs) AS n_inputs,
    (SELECT count(*) FROM inputs SEMI JOIN entries USING (stem)) AS n_done,
    (SELECT count(*) FROM inputs ANTI JOIN entries USING (stem)) AS n_pending,
    (SELECT count(DISTINCT stem) FROM entries ANTI JOIN inputs USING (stem)
        WHERE ends_with(file_name, '.parquet')) AS n_other_outputs
