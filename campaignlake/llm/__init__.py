"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents, pages or vectors;
``queries`` applies them to whole tables. Nothing else in the library imports
this package.
"""
