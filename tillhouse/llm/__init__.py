"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

The operators take DataFrames of documents (``doc_id``, ``text``), pages (``page_id``, ``url``, ``html``)
or vectors (``vec_id``, ``vector``). They read only their documented columns, so extra columns can have any name.
``queries`` applies each operator to the tables in a corpus directory.
"""
