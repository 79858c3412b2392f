"""Operators that prepare large text corpora for training language models.

Every operator takes a DataFrame with an id and a text column and works on whole texts.
Null texts count as empty. Other input columns are ignored unless a function says
otherwise, so their names cannot clash with the columns an operator adds.
"""
