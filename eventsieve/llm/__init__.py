"""Operators that prepare language-model training data: documents, conversations and vectors."""
