"""Operators that turn raw crawled text into training data.

Each module holds one operator with a DataFrame interface and, at its end, the
job that applies it to the tables of a landing folder. Nothing else in the
library depends on this package.

Rules every operator follows:

- A null text counts as an empty one; no row is dropped unless dropping rows
  is what the operator is for.
- Columns an operator adds replace input columns of the same name (compared
  without case, as Spark does); all other input columns are kept.
- Results depend on the rows alone, not on their order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks; sending them by value means
# executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
