"""Text corpus preprocessing for language-model training.

`documents` have a long `doc_id` and a string `text`. Unless its docstring says otherwise, every
operator handles edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are never
  truncated.
- Null and duplicate `doc_id` values are passed through, and duplicate rows give duplicate results.
- Empty input gives an empty result with the usual schema.
- Extra columns never affect the result, whatever their names. Operators that describe documents
  omit them, and operators that filter or edit documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
