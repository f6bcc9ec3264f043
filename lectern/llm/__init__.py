"""Operators that turn a raw text corpus into training data for language models.

They work on tables of documents (``doc_id``, ``text``, ``source``), web pages (``page_id``, ``url``, ``html``) and
embeddings (``vec_id``, ``embedding``, ``label``). Unless its docstring says more, an operator

- returns one row per input row, also for repeated rows and for null or repeated ids, and none for an empty table;
- passes further columns through whatever their names, except that its outputs replace columns of the same name;
- reads whole texts of any length, and takes a null text as an empty one;
- gives the same result however the input is partitioned.

The rest of the library does not depend on this package.
"""
