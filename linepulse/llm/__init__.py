"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a text column and, for cross-row operations, an id column. They
handle edge cases consistently, and each operator's docstring gives the specifics:

- Any column may be null, and the input may be empty. Texts are never truncated.
- A document is identified by the composite key of id and text. Rows that match on both are
  duplicates, while rows that share only an id are different documents. Null ids sort last.
- Extra columns do not affect an operator. When they are passed through, an output column
  overwrites any input column with the same name.
"""
