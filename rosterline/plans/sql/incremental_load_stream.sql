WITH
-- include raw_documents, elements, loaded_rows
SELECT * FROM loaded
