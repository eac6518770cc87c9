"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a thin query
``(spark, tables_dir)`` that applies it to the ``documents`` table.
"""
