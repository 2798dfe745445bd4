"""Operators that turn a web corpus into training data for a language model.

* Extraction and filtering: ``site_style``, ``url_filter``, ``language_id``, ``quality``.
* Deduplication and leak removal: ``jaccard``, ``embedding_dedup``, ``repeats``, ``decontamination``.
* Tokenisation: ``token_counts``, ``packing``.
* ``queries`` applies these operators to a directory of tables. The other modules are helpers.

Nothing else in the library imports this package.
"""
