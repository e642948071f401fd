"""Prepare text for training language models: filter, deduplicate, tokenize, pack and archive it.

Documents are rows with a ``doc_id`` (bigint) and a ``text``. Nothing else in the library depends on this subpackage.
"""
