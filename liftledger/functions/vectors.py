"""Build MLlib vectors from plain columns without using a Python worker."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR_WRAPPER_SCHEMA = StructType([StructField("vector", VectorUDT())])


def sparse_vector(
    size: int, numeric_cols: Sequence[Column], one_hot_indices: Sequence[Column]
) -> Column:
    """Build a sparse vector that starts with ``numeric_cols`` and has a 1 at each of ``one_hot_indices``.

    The indices must be in ascending order. Zeros are not stored, and null indices are skipped. Parsing JSON is Spark's
    only built-in way to create a sparse vector, and it preserves full double precision.
    """
    entries = [(value != 0, index, value) for index, value in enumerate(numeric_cols)]
    entries += [(index.isNotNull(), index, 1) for index in one_hot_indices]
    # Build the JSON manually, because to_json fails when two threads evaluate it on the same local relation.
    indices, values = (
        F.concat_ws(
            ",",
            F.lit(None),
            *[F.when(entry[0], entry[field]).cast("string") for entry in entries],
        )
        for field in (1, 2)
    )
    prefix = f'{{"vector": {{"type": 0, "size": {max(size, 1)}, "indices": ['
    return F.from_json(
        F.concat(F.lit(prefix), indices, F.lit('], "values": ['), values, F.lit("]}}")),
        _VECTOR_WRAPPER_SCHEMA,
    )["vector"]
