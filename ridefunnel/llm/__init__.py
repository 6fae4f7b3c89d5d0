"""Preparing text for language-model training: scoring, filtering, deduplication, packing.

Each module holds one operator.  An operator takes a DataFrame of documents
(``doc_id``, ``text`` and any further columns) and returns a DataFrame; the
functions taking ``(spark, data_dir)`` at the end of a module apply it to a
whole ``documents`` or ``embeddings`` table.
"""
