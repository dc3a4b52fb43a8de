"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

A *document* is a row with a bigint ``doc_id`` and a string ``text``. Its *words* are delimited by ASCII whitespace.
Unless documented otherwise, operators pass all other columns through, and an added column replaces any existing
column with the same name.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
