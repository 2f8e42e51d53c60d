"""Operators that turn a raw corpus into training data for language models.

Filtering      ``toxicity``, ``quality``, ``languages``
Repair         ``conversations``
Phrase mining  ``collocations``
Deduplication  ``simhash``, ``embedding_dedup``, ``fingerprints``
Ordering       ``curriculum``, ``sharding``
Tokenization   ``bpe``, ``token_files``
Web archives   ``warc``

``plans`` applies each operator to a data directory. The rest of the library does not depend on this package.
"""
