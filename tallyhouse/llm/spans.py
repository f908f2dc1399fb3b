"""Remove matched spans from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import map_batches, split_batches
from tallyhouse.llm.columns import text_bytes, variant_hash
from tallyhouse.llm.segments import TextUnit

_RESULT_DDL = "doc_id bigint, n_units bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>, kept binary"


def remove_matches(docs: DataFrame, matches: DataFrame, unit: TextUnit) -> DataFrame:
    """Return ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` text for each row of ``docs``.

    Overlapping or adjacent matches are merged into one span with an exclusive end.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_DDL))

    def remove_from_batches(batches):
        for batch in split_batches(batches, "text"):
            starts, lengths = (
                field.to_numpy() for field in batch["matches"].flatten().flatten()
            )
            bounds = np.cumsum(
                batch["matches"].value_lengths().fill_null(0).to_numpy()
            )[:-1]
            ranges_by_doc = np.split(
                np.column_stack([starts, starts + lengths]), bounds
            )
            results = (
                _remove_spans(text, ranges, unit)
                for text, ranges in zip(batch["text"].to_pylist(), ranges_by_doc)
            )
            yield pa.record_batch([batch["doc_id"], *zip(*results)], schema=schema)

    matches_by_doc = matches.groupBy("doc_id", "variant").agg(
        F.collect_set(F.struct("start", "length")).alias("matches")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), variant_hash(), text_bytes().alias("text")
    )
    return map_batches(
        texts.join(matches_by_doc, ["doc_id", "variant"], "left"),
        remove_from_batches,
        _RESULT_DDL,
    )


def _remove_spans(
    text: bytes, ranges: np.ndarray, unit: TextUnit
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    spans = []
    for start, end in sorted(ranges.tolist()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    units = unit.split(text)
    bounds = [0, *(bound for span in spans for bound in span), len(units)]
    retained_parts = (
        unit.join(units[low:high])
        for low, high in zip(bounds[::2], bounds[1::2])
        if low < high
    )
    return (
        len(units),
        sum(end - start for start, end in spans),
        spans,
        unit.separator.join(retained_parts),
    )
