"""Text corpus preparation for language model training: scoring, scanning, deduplication, mixing and packing.

Every operator reads a table of documents with ``doc_id`` and ``text`` columns; some also read ``source``. Unless
documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Every row is a document, even if its ``doc_id`` is null or duplicated. Null IDs sort last.
* Other columns are never read, whatever their names. Reports omit them and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
