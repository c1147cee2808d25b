"""Corpus operators: the steps that turn raw documents and web pages into training data.

Every operator takes a DataFrame with its own column names as parameters and
returns the input's columns plus its results.  A result replaces an input
column of the same name.  The function at the end of each module applies the
operator to a folder of tables with production parameters.
"""
