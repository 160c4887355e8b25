"""Ordered folds over keyed rows, for state machines a window cannot express.

Rows are hash-partitioned on the key and sorted within each partition, then a
Python step function walks them batch by batch through ``mapInPandas``.  The
state of the current key is carried across Arrow batches, so memory stays at
one batch however many rows a key holds; the only serial part is the fold of
one key, which its own semantics demand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from switchyard.session import ship_package

Step = Callable[[Any, Any], tuple[Any, Iterable[tuple]]]


def fold_sorted(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    init: Callable[[], Any],
    step: Step,
    schema: StructType,
    finish: Callable[[tuple, Any], Iterable[tuple]] | None = None,
) -> DataFrame:
    """Fold the rows of each key in ``order``.

    ``step(state, row)`` returns the new state and the output tuples for that
    row; ``finish(key, state)`` may emit rows when a key ends.  Output tuples
    follow ``schema``.
    """
    columns = [f.name for f in schema.fields]
    positions = None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nonlocal positions
        current = None
        state = None
        for pdf in batches:
            out: list[tuple] = []
            key_cols = [pdf.columns.get_loc(k) for k in keys]
            for row in pdf.itertuples(index=False, name="Row"):
                key = tuple(row[i] for i in key_cols)
                if key != current:
                    if current is not None and finish is not None:
                        out.extend(finish(current, state))
                    current, state = key, init()
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame.from_records(out, columns=columns)
        if current is not None and finish is not None:
            tail = list(finish(current, state))
            if tail:
                yield pd.DataFrame.from_records(tail, columns=columns)

    ship_package(df.sparkSession)
    partitioned = df.repartition(*keys).sortWithinPartitions(*(keys + order))
    return partitioned.mapInPandas(run, schema)
