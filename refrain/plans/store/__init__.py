"""Jobs that populate, read and maintain the document store and other sink tables."""
