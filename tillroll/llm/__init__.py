"""Text preprocessing for LLM training: filtering, deduplication, tokenization and archives.

Document operators read only the `doc_id` (integer) and `text` columns and ignore all others,
regardless of name. Unless documented otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
- text of any length is processed without truncation;
- reports have one row per input row, including null IDs and duplicate rows;
- empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
