"""Turn a text corpus into training data for language models: filter, deduplicate, tokenize, pack and shard it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string. Documents are processed in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- IDs and entire rows may be null or duplicated; each operator documents how it handles them.

Nothing else in the library depends on this package.
"""
