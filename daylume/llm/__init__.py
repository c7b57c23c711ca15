"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text``, and for some operators ``source`` or ``lang``. The following
rules apply to every operator; operator-specific behaviour is described in each docstring.

- The output has ``doc_id``, the passthrough columns in ``carry`` and the operator's result columns. Other input columns
  are never read, so their names cannot collide. A result column replaces a passthrough column of the same name.
- Null text is treated as empty. Texts are not chunked, so memory use is proportional to the longest one.
- A null ``doc_id`` is passed through like any other value, and duplicate rows are treated as separate rows.
- Empty input produces an empty result with the usual schema.
- Results do not depend on partitioning or row order. Intermediate tables are written to the shared directory in
  ``spark.checkpoint.dir``, so losing an executor only requires rerunning its in-flight tasks.
"""
