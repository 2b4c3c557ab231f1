"""Training corpus preparation: filtering, deduplication, decontamination, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Null is a valid id and sorts last. Ties are broken by the smaller id.
- Reports have one row per input row, so duplicate rows are preserved.
- Empty input produces an empty result with the usual output schema.
- Operators that filter or resample documents pass every other column through, regardless of its name.
  Operators that add columns replace input columns of the same name.
"""

from peerscreen.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)
