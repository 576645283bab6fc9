"""Preparing text corpora for model training: language, duplicates, mixing, packing, sharding.

Every operator takes a table of documents (an id column and a text column,
``doc_id`` and ``text`` unless named otherwise) and runs as Spark stages whose
tasks hold bounded pieces of the data.
"""
