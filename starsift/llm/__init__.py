"""Text corpus preparation for language model training.

Operators take and return DataFrames. A *document* is a row with an integer ``doc_id`` and a ``text``; null text
is treated as empty. Unless an operator says otherwise, text is split into words on ASCII whitespace.

Each module ends with a query, a function of ``(spark, data_dir)`` that applies its operator to a standard table.
Nothing else in the library depends on this package.
"""
