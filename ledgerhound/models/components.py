"""Principal component analysis (PCA) of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ledgerhound.models.preprocessing import InputColumns, Preprocessor
from ledgerhound.operators.correlation import compute_correlation_matrix


def with_principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int = 5
) -> DataFrame:
    """Add ``pc1``, ``pc2``, ... by projecting the standardised columns onto their top principal components.

    The covariance of standardised columns is their correlation matrix, so only that small matrix is collected to
    the driver. For reproducibility, each eigenvector is oriented so that its largest-magnitude entry is positive.
    """
    if not 1 <= num_components <= len(columns):
        raise ValueError(
            f"Cannot take {num_components} components of {len(columns)} columns"
        )
    scaler = Preprocessor.fit(df, InputColumns(scaled=columns))
    scaled_columns = [scaler.scaled(name) for name in columns]
    _, eigenvectors = np.linalg.eigh(compute_correlation_matrix(df, columns))
    components = {}
    for rank, eigenvector in enumerate(eigenvectors.T[::-1][:num_components], start=1):
        loadings = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).round(12).argmax()]
        )
        components[f"pc{rank}"] = sum(
            column * float(loading) for column, loading in zip(scaled_columns, loadings)
        )
    return df.withColumns(components)
