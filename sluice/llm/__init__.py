"""Preparation of language-model training data.

Each module is one operator: a function of DataFrames with its own options
and a docstring that states what it returns for null, empty and repeated
input. ``sluice.llm.jobs`` applies them to the tables of a base folder.
"""
