"""Text corpus preprocessing for language-model training. See README.md in this folder.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They process whole
documents, treat null text as empty and ignore extra columns regardless of their names. Empty input
produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
