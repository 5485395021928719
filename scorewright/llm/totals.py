"""Element-wise totals of equally long arrays that tasks produce."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 8


def total(rows: DataFrame, column: str, dtype, combine=np.add) -> np.ndarray | None:
    """Combine the arrays stored as bytes in `column`; null rows are skipped.

    Every array is cut into the same few parts, and a task combines one part of
    all arrays. So the driver receives the bytes of a single array, whatever the
    number of rows. Without any array the result is None.
    """

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = result = None
        for batch in batches:
            for part, value in zip(batch.column(0), batch.column(1)):
                array = np.frombuffer(value.as_buffer(), dtype)
                result = array.copy() if result is None else combine(result, array, out=result)
        if result is not None:
            columns = [pa.array([part.as_py()], pa.int32()), pa.array([result.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "value"])

    item = np.dtype(dtype).itemsize
    size = (F.ceil(F.octet_length(column) / (item * _PARTS)) * item).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.lit(_PARTS - 1)), lambda part: F.substring(F.col(column), part * size + 1, size))
    parts = rows.where(F.col(column).isNotNull()).select(F.posexplode(cut).alias("part", "value"))
    found = parts.repartitionById(_PARTS, "part").mapInArrow(combined, "part int, value binary").collect()
    return np.concatenate([np.frombuffer(value, dtype) for _, value in sorted(found)]) if found else None
