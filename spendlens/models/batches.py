"""Fit a model to projects in vectorised batches, isolating failures to the projects that cause them."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FitFunction = Callable[..., Sequence[np.ndarray]]


def fit_per_project(
    fit: FitFunction,
    inputs: Sequence[Column | str],
    outputs: Mapping[str, str],
    chunk_size: int = 256,
) -> Column:
    """Apply ``fit`` as a pandas UDF and return a struct of its ``outputs``, with null fields where the fit fails.

    Projects with the same input array lengths are stacked, so ``fit`` receives one matrix per input, with one
    row per project, and returns one array per output. Each result row must be independent of the other rows.
    """

    def fit_batch(*columns: pd.Series) -> pd.DataFrame:
        projects = list(zip(*columns))
        indices_by_shape = defaultdict(list)
        for index, arrays in enumerate(projects):
            indices_by_shape[tuple(map(len, arrays))].append(index)
        results = {}
        for indices in indices_by_shape.values():
            for start in range(0, len(indices), chunk_size):
                chunk_indices = indices[start : start + chunk_size]
                results.update(
                    zip(
                        chunk_indices,
                        _fit_or_split(
                            fit, [projects[i] for i in chunk_indices], len(outputs)
                        ),
                    )
                )
        return pd.DataFrame(
            [results[i] for i in range(len(projects))],
            columns=list(outputs),
            dtype=object,
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in outputs.items())
    return F.pandas_udf(fit_batch, schema)(*inputs)


def _fit_or_split(
    fit: FitFunction, projects: list[tuple], n_outputs: int
) -> list[tuple]:
    try:
        with np.errstate(divide="raise", over="raise", invalid="raise"):
            return list(zip(*fit(*map(np.stack, zip(*projects)))))
    except (ArithmeticError, ValueError) as error:
        if len(projects) == 1:
            logging.getLogger(__name__).warning(
                "A series could not be fitted: %r", error
            )
            return [(None,) * n_outputs]
        midpoint = len(projects) // 2
        return _fit_or_split(fit, projects[:midpoint], n_outputs) + _fit_or_split(
            fit, projects[midpoint:], n_outputs
        )
