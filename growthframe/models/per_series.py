"""Apply a NumPy function to each entity's time series."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from growthframe import models


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(models)


def apply_per_series(
    func: Callable, return_type: str, *array_cols: Column | str
) -> Column:
    """Apply ``func`` to each row's ``array_cols``. Unlike a grouped map, this handles many entities per Arrow batch."""
    register_pickle_by_value()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, spark_type)(*array_cols)
