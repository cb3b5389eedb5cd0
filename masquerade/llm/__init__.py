"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table (doc_id, text, lang,
source, n_chars). `masquerade.llm.jobs` applies them to whole tables.
"""
