"""Operators that prepare training text: language, quality, duplicates, packing, tokens and shards.

Every operator takes a table of documents with the columns ``doc_id`` and
``text``.  Other columns are ignored, so their names cannot clash.  Rows are
never dropped: a null text counts as empty unless an operator says otherwise,
and repeated rows each get their own result.
"""
