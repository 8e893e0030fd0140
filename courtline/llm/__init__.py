"""Operators that prepare text for language-model training.

Each module holds one operator with its own parameters and a thin job of
``(spark, data_dir)`` that applies it to a whole table. Nothing outside this
subpackage imports it.
"""
