-- Streaming ends with the same fact as the batch load.
SELECT * FROM ${build_fact}
