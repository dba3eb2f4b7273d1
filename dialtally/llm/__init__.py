"""Operators that prepare text for language-model training.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string
``text``, and follows these rules:

* It returns one row per input row, so duplicates are preserved and empty input gives empty output.
* Null text is treated as empty. Text is never truncated, regardless of length.
* A row with a null ``doc_id`` is processed like any other.
* Extra columns are ignored, whatever their names. Those listed in ``keep`` are passed through,
  except where the operator returns a column of the same name.

Embedding operators take an integer ``vec_id`` and an ``embedding`` array instead.
"""
