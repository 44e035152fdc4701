"""Size tasks by row count when compressed size is a poor estimate of memory use."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quarterline.operators import joins


def estimate_task_count(df: DataFrame, weight: Column | int = 1) -> int:
    """Estimate the tasks needed for about `ROWS_PER_TASK` rows each, counting a row as `weight`."""
    total_rows = df.agg(F.sum(lit(weight))).first()[0] or 0
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(total_rows / joins.ROWS_PER_TASK))
