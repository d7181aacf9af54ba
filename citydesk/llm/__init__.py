"""Text corpus preparation for language model training. Nothing else in citydesk depends on it.

Unless an operator documents otherwise, words are split on ASCII whitespace, null text is treated
as empty, and an output column replaces an input column of the same name.
"""
