"""Training corpus preparation: filtering, deduplication, extraction, archiving, tokenization and search.

Nothing else in the library depends on this subpackage.

Unless documented otherwise, *documents* are rows with an integer ``doc_id`` and a string ``text``.
Other columns are passed through or ignored regardless of name, except that an operator's output columns
replace input columns of the same name. Empty input produces an empty result with the usual schema.
"""
