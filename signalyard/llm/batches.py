"""Apply Python functions to text in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def apply_text_udf(
    func_factory: Callable[[], Callable[[str], Any]], return_type: pa.DataType
) -> Column:
    """Apply a function, built once per task by ``func_factory``, to ``text``. Nulls are passed as empty strings."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(text.as_py() or "") for text in batch], return_type)

    return apply("text")
