"""Operators for preparing language-model training data: filters, near-duplicate
detection, formatting, tokenisation and output formats.  Each module holds one
operator; ``queries`` applies them to the tables of a data folder."""
