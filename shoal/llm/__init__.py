"""Corpus preparation for language-model training: Spark jobs over documents, pages and vectors."""
