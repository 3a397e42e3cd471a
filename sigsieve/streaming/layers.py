"""A Parquet table that adds a layer per batch and uses compaction to limit the layer count."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources.files import join
from sigsieve.sources.stores import materialize
from sigsieve.streaming.ledger import CommitLog


class Layer(NamedTuple):
    """A layer's folder index and row count."""

    slot: int
    n_rows: int


def count_retained_layers(
    layers: Sequence[Layer], n_batch_rows: int, max_layers: int
) -> int:
    """Return how many of the oldest layers to retain. The rest are compacted with the batch.

    Compaction is size-tiered, so small batches do not rewrite a large layer.
    """
    sizes = [layer.n_rows for layer in layers]
    if len(sizes) < max_layers:
        return len(sizes)
    n_retained = max(len(sizes) - 1, 0)
    while n_retained and sizes[n_retained - 1] <= 2 * (
        sum(sizes[n_retained:]) + n_batch_rows
    ):
        n_retained -= 1
    return n_retained


@dataclass(frozen=True)
class LayeredTable:
    """A table with one folder per layer. The commit log lists the live layers, oldest first.

    Each batch writes to a slot that is neither live nor retired by the previous commit, so neither
    an interrupted write nor a concurrent read exposes a partially written table.
    """

    ledger: CommitLog
    folder: str
    schema: StructType | str

    def live(self) -> list[Layer]:
        return [Layer(*layer) for layer in self.ledger.last().notes.get("layers", ())]

    def read(self, layers: Sequence[Layer]) -> DataFrame:
        if not layers:
            return create_small_dataframe(self.ledger.spark, [], self.schema)
        folders = [self._path(layer.slot) for layer in layers]
        return self.ledger.spark.read.schema(self.schema).parquet(*folders)

    def commit(
        self, df: DataFrame, n_retained: int, batch_id: int, **metadata: Any
    ) -> None:
        """Commit a batch, replacing all but the first ``n_retained`` layers with ``df``."""
        layers = self.live()
        reserved = {
            *(layer.slot for layer in layers),
            *self.ledger.last().notes.get("retired", ()),
        }
        slot = next(
            candidate for candidate in itertools.count() if candidate not in reserved
        )
        new_layer = Layer(slot, materialize(df, self._path(slot)).count())
        retired = [layer.slot for layer in layers[n_retained:]]
        self.ledger.record(
            batch_id,
            layers=[*layers[:n_retained], new_layer],
            retired=retired,
            **metadata,
        )

    def _path(self, slot: int) -> str:
        return join(self.folder, f"layer-{slot}")
