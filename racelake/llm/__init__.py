"""Operators for building language-model training corpora from documents, pages and vectors."""
