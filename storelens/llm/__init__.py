"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or vectors;
``jobs`` applies them to the tables of a folder, and ``corpus_pipeline`` at the
top of the repository chains five of them.
"""
