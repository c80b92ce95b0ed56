"""Building language-model training data from web documents.

Each module holds one operator on DataFrames; :mod:`farebox.llm.queries`
applies them to a folder of tables.  Nothing else in the package imports
this subpackage.
"""
