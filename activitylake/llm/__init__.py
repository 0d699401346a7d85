"""Operators that prepare text corpora for language-model training.

Each module holds one operator over ``documents`` (doc_id, text, lang, source,
n_chars) or a sibling table. The operators take DataFrames and column names;
``queries`` applies them to a folder of tables with production settings.
"""
