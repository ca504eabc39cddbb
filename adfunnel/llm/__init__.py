"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a ``run_*``
function that applies it to a folder of tables. Nothing outside this package
imports it.
"""
