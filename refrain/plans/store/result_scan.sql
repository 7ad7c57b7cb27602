SELECT * FROM stored_documents
