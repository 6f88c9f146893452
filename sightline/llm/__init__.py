"""Text corpus preprocessing for language model training.

All operators follow these conventions; see each docstring for operator-specific behaviour:

- Null text is treated as an empty string. Input text is never truncated.
- Ids may be duplicated or null: every input row counts as a document.
- Empty input produces an empty result with the usual schema.
- An output column overwrites an input column of the same name. Temporary columns never collide with input columns.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.
"""
