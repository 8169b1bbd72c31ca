"""Scoring with a caller's own Python model object.

MLlib models score inside the JVM; this path is for an object exposing
``predict_proba(frame)`` (for example one loaded from a model file). The
model is shipped to the executors once per task and applied to Arrow batches
of rows, never row by row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def positive_class_probability(model, feature_names: Sequence[str]):
    """A pandas UDF returning ``model.predict_proba(features)[:, 1]``."""
    names = list(feature_names)

    @pandas_udf("double")
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            frame = batch.copy()
            frame.columns = names
            yield pd.Series(model.predict_proba(frame)[:, 1])

    def apply(*cols: Column | str) -> Column:
        return predict(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))

    return apply
