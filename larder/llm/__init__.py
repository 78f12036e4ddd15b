"""Operations for preparing language-model training data from tables of documents.

Each module holds one operator: a function from DataFrames to a DataFrame that documents its
method, its parameters and what it returns for unusual rows, and beside it a query that applies
the operator to the tables of a folder.
"""
