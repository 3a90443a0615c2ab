SELECT doc_id, regexp_replace(text, '[^a-zA-Z ]', '', 'g') AS text FROM documents
