"""Text corpus preprocessing for language model training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

* null text is treated as empty, and rows with a null `doc_id` are dropped;
* texts are processed in full, regardless of length;
* other columns are never read, so they cannot cause name collisions;
* an empty input produces an empty result with the usual schema.
"""
