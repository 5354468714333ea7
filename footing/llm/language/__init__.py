"""Word-level and document-level language identification."""
