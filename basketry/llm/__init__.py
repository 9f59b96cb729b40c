"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame; the
``queries`` module applies each of them to the ``documents`` table of a folder.
"""
