"""Operators that prepare a text corpus for training language models.

* Filtering: ``toxicity``, ``language``, ``url_lists``, ``licenses``, ``decontamination``.
* Near-duplicate detection: ``text_duplicates``, ``vector_duplicates``.
* Layout and storage: ``packing``, ``sharding``, ``warc``.

``reports`` applies each operator to the tables in a data directory. Nothing else in the library imports this package.

All operators follow the same conventions. Every input row produces a result, including duplicate rows. Other columns
are passed through, but an output column overwrites any input column with the same name.
"""
