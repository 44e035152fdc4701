"""Text preprocessing for language-model training: filtering, deduplication, tokenising and packing.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text`, and:

- null text is treated as empty, and rows with a null ID are ignored;
- rows are deduplicated by ID, keeping the lexicographically greatest text;
- other columns are ignored, so their names cannot collide;
- empty input produces empty output.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
