"""Build the training subsample incrementally from streaming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.functions.scalars import is_fraud, is_labelled
from ledgerhound.operators.sampling import in_bernoulli_sample
from ledgerhound.schema import DEFAULT_SEED
from ledgerhound.sources.transactions import conform_to_schema, deduplicate_transactions
from ledgerhound.streaming.job import StreamJob


class IncrementalSubsample(StreamJob):
    """Appends all fraud rows and samples non-fraud rows with probability ``fraction``, without duplicates.

    Sampling is deterministic by id, so the deduplication state only needs to hold the sampled ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fraction: float = 0.1,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(spark, output_dir)
        self.kept = is_labelled() & (
            is_fraud() | in_bernoulli_sample(fraction, "subsample", seed)
        )
        self.subsample = self.table("subsample")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_transactions(conform_to_schema(stream_df).filter(self.kept))

    def handle(self, batch_df: DataFrame, version: int) -> None:
        self.subsample.append(batch_df, version)

    def result(self) -> DataFrame:
        return self.subsample.read()
