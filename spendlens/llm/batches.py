"""Run Python UDFs on text in size-bounded chunks, with array helpers for use inside those UDFs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 2**20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about 1 MB of text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[list[str]], Sequence], text_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one value per text. Nulls are passed as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk].fill_null("").to_pylist()), arrow_type)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(evaluate, spark_type)(text_col)


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span ``[start, start + width)``."""
    span_ends = np.zeros(size, np.int64)
    span_ends[starts] = starts + width
    return np.maximum.accumulate(span_ends) > np.arange(size)
