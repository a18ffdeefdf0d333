"""Text corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, each operator:

* returns one row per input row, including duplicates and null ids, so empty input gives empty output;
* treats null text as an empty string and processes each text in full, without truncation;
* passes all other columns through, overwriting any that share a name with an output column;
* gives the same result regardless of row order and partitioning.
"""
