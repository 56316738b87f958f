"""Run the code that tenants supply on their own readings.

A tenant's code is a Python file with a function ``transform``, which takes an Arrow
batch of the tenant's readings and returns a text for each, or in a list an exception for
a reading that it can't handle. It runs inside the tasks that hold the readings, in a
process of its own: code that raises an error, ends its process, never returns or changes
global state harms neither other readings nor other tenants. When a whole batch fails, its
halves are tried, down to the readings that fail alone. That takes many calls where many
readings fail, so code that expects failures does better to return them.
"""

from __future__ import annotations

import multiprocessing
from collections.abc import Iterator
from multiprocessing.connection import Connection
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sitesense.config import ship_package

# Longest time that code may take for one batch.
CALL_SECONDS = 30.0
# How often a task starts a tenant's code again after it hung or ended its process.
MAX_RESTARTS = 5


def load_codes(folder: str | Path) -> dict[str, str]:
    """The code of each tenant that has a file ``<tenant>.py`` in ``folder``."""
    return {file.stem: file.read_text() for file in sorted(Path(folder).glob("*.py")) if file.stem != "__init__"}


def _described(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


def _outcomes(result: object, count: int) -> list[tuple[str | None, str | None]]:
    """Text or error of each reading, from what the code returned."""
    errors = {i: _described(r) for i, r in enumerate(result) if isinstance(r, Exception)} if isinstance(result, list) else {}
    if errors:
        result = [None if i in errors else r for i, r in enumerate(result)]
    texts = (result if isinstance(result, (pa.Array, pa.ChunkedArray)) else pa.array(result)).cast(pa.string()).to_pylist()
    if len(texts) != count:
        raise ValueError(f"returned {len(texts)} texts for {count} readings")
    missing = "ValueError: returned no text for a reading"
    return [(text, errors.get(i, missing) if text is None else None) for i, text in enumerate(texts)]


def _serve(pipe: Connection, source: str) -> None:
    """Answer ranges of batches with the outcome of each reading or an error, for as long as the pipe is open.

    A batch comes with the first question about it only.
    """
    problem, transform = None, None
    try:
        namespace: dict = {}
        exec(compile(source, "tenant code", "exec"), namespace)
        transform = namespace["transform"]
    except BaseException as error:
        problem = _described(error)
    pipe.send("ready")
    while True:
        sent, start, count = pipe.recv()
        if sent is not None:
            with pa.ipc.open_stream(sent) as stream:
                batch = stream.read_next_batch()
        answer = (None, problem)
        if problem is None:
            try:
                answer = (_outcomes(transform(batch.slice(start, count)), count), None)
            except BaseException as error:
                answer = (None, _described(error))
        pipe.send(answer)


class CodeProcess:
    """A tenant's code in a process that is started when needed and again after it broke down."""

    def __init__(self, source: str, seconds: float = CALL_SECONDS):
        self.source, self.seconds = source, seconds
        self.process, self.starts = None, 0
        # The batch that the process holds.
        self.held: pa.RecordBatch | None = None

    def _wait(self) -> object:
        if not self.pipe.poll(self.seconds):
            raise TimeoutError(f"no answer within {self.seconds:g} seconds")
        return self.pipe.recv()

    def _ask(self, batch: pa.RecordBatch, start: int, count: int) -> tuple[list[tuple[str | None, str | None]] | None, str | None]:
        if self.process is None and self.starts > MAX_RESTARTS:
            return None, f"not run: the code broke down {self.starts} times before"
        try:
            if self.process is None:
                self.starts += 1
                context = multiprocessing.get_context("fork")
                self.pipe, theirs = context.Pipe()
                self.process = context.Process(target=_serve, args=(theirs, self.source), daemon=True)
                self.process.start()
                theirs.close()
                self._wait()
            sent = None
            if self.held is not batch:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch)
                sent = sink.getvalue().to_pybytes()
            self.pipe.send((sent, start, count))
            self.held = batch
            return self._wait()
        except (EOFError, OSError) as error:
            self.close()
            return None, str(error) if isinstance(error, TimeoutError) else "the code ended its process"

    def run(self, batch: pa.RecordBatch, start: int = 0, count: int | None = None) -> Iterator[tuple[str | None, str | None]]:
        """Text or error of each reading, in order; of ``count`` readings from ``start`` when given."""
        count = batch.num_rows if count is None else count
        outcomes, error = self._ask(batch, start, count)
        if outcomes is not None:
            yield from outcomes
        elif count == 1 or (self.process is None and self.starts > MAX_RESTARTS):
            yield from ((None, error) for _ in range(count))
        else:
            half = count // 2
            yield from self.run(batch, start, half)
            yield from self.run(batch, start + half, count - half)

    def close(self) -> None:
        if self.process is not None:
            self.process.kill()
            self.process.join()
            self.pipe.close()
            self.process = self.held = None


def run_tenant_code(readings: DataFrame, codes: dict[str, str], seconds: float = CALL_SECONDS) -> DataFrame:
    """``readings`` with ``detail``, the text that the tenant's code returned, and ``code_error``.

    Both are null for tenants without code. ``codes`` has the source text of each
    tenant's code; each sees readings of its own tenant only.
    """
    ship_package(readings.sparkSession)
    schema = T.StructType(readings.schema.fields + [T.StructField("detail", T.StringType()), T.StructField("code_error", T.StringType())])
    names, at = schema.fieldNames(), readings.columns.index("tenant")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[str, CodeProcess] = {}
        try:
            for batch in batches:
                details, errors = [None] * batch.num_rows, [None] * batch.num_rows
                for tenant in pc.unique(batch.column(at)).to_pylist():
                    if tenant in codes:
                        code = running.setdefault(tenant, CodeProcess(codes[tenant], seconds))
                        own = pc.indices_nonzero(pc.equal(batch.column(at), tenant))
                        for i, (detail, error) in zip(own.to_pylist(), code.run(batch.take(own))):
                            details[i], errors[i] = detail, error
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(details, pa.string()), pa.array(errors, pa.string())], names)
        finally:
            for code in running.values():
                code.close()

    return readings.mapInArrow(run, schema)
