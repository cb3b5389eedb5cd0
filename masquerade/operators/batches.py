"""Batched custom transforms: a user hook over Arrow record batches.

``transform_batches`` is the extension point for transforms that built-in
rules cannot express (for example a call to an external service, or keys
that must be loaded on executors).  Spark keeps the partitioning; each
partition opens one transformer lazily, on its first non-empty batch, feeds
it slices of at most ``batch_size`` rows with the input's schema, and always
closes it, also when a call fails.  Every returned batch must keep the row
count and schema, otherwise the task fails instead of publishing misaligned
rows.

Data crosses to Python workers as Arrow batches (``mapInArrow``); no row is
collected on the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchFn = Callable[[pa.RecordBatch], pa.RecordBatch]
Opener = Callable[[], AbstractContextManager]

DEFAULT_BATCH_SIZE = 1000


class BatchContractError(RuntimeError):
    """A transformer returned a batch with another row count or schema."""


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)


def run_partition(
    batches: Iterator[pa.RecordBatch], open_transformer: Opener, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Drive one partition: open lazily, slice, check every reply, always close."""
    manager = None
    transform: BatchFn | None = None
    try:
        for batch in batches:
            for piece in _slices(batch, batch_size):
                if piece.num_rows == 0:
                    continue
                if transform is None:
                    opened = open_transformer()
                    transform = opened.__enter__()
                    manager = opened  # only what did open is closed
                out = transform(piece)
                if out.num_rows != piece.num_rows:
                    raise BatchContractError(
                        f"transformer returned {out.num_rows} rows for a batch of {piece.num_rows}"
                    )
                if not out.schema.equals(piece.schema, check_metadata=False):
                    raise BatchContractError("transformer changed the batch schema")
                yield out
    except BaseException as exc:
        if manager is not None:
            opened, manager = manager, None
            opened.__exit__(type(exc), exc, exc.__traceback__)
        raise  # also if the hook asks to swallow the error: the rows would be lost
    finally:
        if manager is not None:
            manager.__exit__(None, None, None)


def _ensure_importable_on_local_workers(df: DataFrame) -> None:
    """In local mode, let Python workers import this package from its checkout.

    On a cluster the package is installed on executors (``--py-files`` or a
    wheel); this only extends the worker path when the master is local.
    """
    sc = df.sparkSession.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (current, root) if p])


def transform_batches(
    df: DataFrame, open_transformer: Opener, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Apply a user transformer to ``df`` in batches of at most ``batch_size`` rows.

    ``open_transformer()`` must return a context manager whose ``__enter__``
    yields a function ``RecordBatch -> RecordBatch``.  It is opened at most
    once per non-empty partition.  Works on batch and streaming frames; the
    output has the input's schema, with column metadata kept.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    _ensure_importable_on_local_workers(df)
    schema = df.schema
    names = [f.name for f in schema.fields]
    # Columns cross into Python under positional names, so names with dots
    # or backticks survive; the transformer still sees the real names.
    positional = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*positional)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (b.rename_columns(names) for b in batches)
        for out in run_partition(named, open_transformer, batch_size):
            yield out.rename_columns(positional)

    out = renamed.mapInArrow(per_partition, renamed.schema)
    # Restore the real names and each column's metadata.
    return out.select(*[F.col(p).alias(f.name, metadata=f.metadata) for p, f in zip(positional, schema.fields)])


class ServiceClient:
    """What an external de-identification service client provides.

    ``deidentify(template, table)`` sends one table of rows under a named
    template and returns the rewritten table; ``close()`` releases the
    connection.
    """

    def deidentify(self, template: str, table: pa.Table) -> pa.Table:
        raise NotImplementedError

    def close(self) -> None:
        raise NotImplementedError


def service_transformer(connect: Callable[[], ServiceClient], template: str) -> Opener:
    """Opener for :func:`transform_batches` that sends each batch to an external service.

    ``connect`` runs on the executor, once per non-empty partition, so
    credentials and keys can be loaded there rather than shipped from the
    driver.  Replies are cast back to the batch schema; a reply with other
    columns or another row count fails the task.
    """

    class _Session:
        def __enter__(self) -> BatchFn:
            self.client = connect()

            def call(batch: pa.RecordBatch) -> pa.RecordBatch:
                reply = self.client.deidentify(template, pa.Table.from_batches([batch]))
                if reply.column_names != batch.schema.names:
                    raise BatchContractError("service reply has other columns than the request")
                reply = reply.cast(batch.schema).combine_chunks()
                batches = reply.to_batches()
                return batches[0] if batches else pa.RecordBatch.from_pylist([], schema=batch.schema)

            return call

        def __exit__(self, *exc) -> bool:
            self.client.close()
            return False

    return _Session
