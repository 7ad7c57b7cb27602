"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets."""
