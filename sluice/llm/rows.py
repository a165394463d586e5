"""Run a text function over a column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.session import ship_package

# Texts handed to one call hold about this many characters, so that a batch
# of very long documents does not need more memory than one of short ones.
BATCH_CHARS = 4_000_000

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}


def bounded_slices(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` slices of ``texts``; null texts come out empty."""
    start, size, held = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        if held and size + len(text) > limit:
            yield start, held
            start, size, held = i, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[tuple[str, str]],
    worker: Callable[[], Callable[[list[str]], tuple[list[int] | None, list[list]]]],
) -> DataFrame:
    """The columns ``keep`` of ``df`` and the columns ``fields`` computed from ``text``.

    ``worker()`` runs once per task and returns the function that maps a list
    of texts to ``(source, columns)``: ``source`` gives the index of the text
    that each output row belongs to, or is None for one row per text.
    """
    ship_package(df.sparkSession)
    names = [*keep, *(name for name, _ in fields)]
    kept = df.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"`{n}` {t}" for n, t in fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = worker()
        for batch in batches:
            for start, texts in bounded_slices(batch.column(len(keep))):
                source, columns = apply(texts)
                rows = batch.slice(start, len(texts))
                held = [rows.column(i) for i in range(len(keep))]
                if source is not None:
                    index = pa.array(source, pa.int64())
                    held = [c.take(index) for c in held]
                made = [pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays([*held, *made], names=names)

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, schema)
