"""Run rate-limited language model inference on the executors, with one call per batch."""

import hashlib
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.batches import build_prompt
from starsift.schemas import CATEGORIES, SENTIMENTS, STRING, TIMESTAMP, columns

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INSTRUCTIONS = f"""\
Label each of the customer reviews below. Answer with nothing but a JSON array that holds one \
object per review, in the order given. Each object has four fields:
"sentiment": {" | ".join(SENTIMENTS)}
"category": what the review is mainly about: {" | ".join(CATEGORIES)}
"pain_point": the problem in a single sentence if the review is negative, else null
"insight": a single sentence of advice for the merchant, or null"""

_RESPONSE_SCHEMA = StructType(
    columns(called_at=TIMESTAMP, response_text=STRING, error=STRING)
)
# An Arrow record batch holds thousands of calls, which use far more memory as Python objects.
# Convert, process and yield only this many at a time.
_CALLS_PER_SLICE = 32


@dataclass(frozen=True)
class ModelRequest:
    """The input for one model call. Hosted models receive ``instructions`` and ``prompt``.

    ``reviews`` holds the same reviews as dictionaries, for models that don't use prompts.
    """

    instructions: str
    prompt: str
    reviews: Sequence[dict]


# Returns the model's raw response text for a request. Must be picklable and may raise.
Model = Callable[[ModelRequest], str | None]


@dataclass(frozen=True)
class RateLimit:
    """A cluster-wide limit of ``calls_per_minute``, split across ``lanes`` parallel tasks."""

    calls_per_minute: float
    lanes: int

    def __post_init__(self) -> None:
        if self.calls_per_minute <= 0 or self.lanes < 1:
            raise ValueError("A rate limit needs a positive rate and at least one lane")

    @property
    def seconds_per_call(self) -> float:
        """The minimum interval between calls within one task."""
        return 60 * self.lanes / self.calls_per_minute


def call_model(
    batches: DataFrame,
    model: Model,
    rate_limit: RateLimit | None = None,
    receipts: str | None = None,
    retry_delays: Sequence[float] = (),
) -> DataFrame:
    """Send each row's ``reviews`` to the model; add ``called_at``, ``response_text``, ``error``.

    A call that raises is retried after each delay in ``retry_delays``, in seconds. If retries are
    exhausted or the response is not a string, only that call fails.

    Every evaluation of the result calls the model again, so materialize it before use. If
    ``receipts`` names a directory on shared storage, each response is cached there on arrival.
    Tasks rerun after an executor loss or an interrupted job then reuse the cached responses
    instead of paying for duplicate calls.
    """
    input_cols = batches.columns
    seconds_per_call = rate_limit.seconds_per_call if rate_limit else 0.0
    response_type = pa.struct(to_arrow_schema(_RESPONSE_SCHEMA))

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = _ModelClient(
            model,
            seconds_per_call,
            retry_delays,
            _ResponseCache(receipts) if receipts else None,
        )
        for chunk in _slice_batches(record_batches, _CALLS_PER_SLICE):
            requests = zip(
                *[chunk[name].to_pylist() for name in ("batch", "prompt", "reviews")]
            )
            responses = [
                client.answer(batch_id, ModelRequest(INSTRUCTIONS, prompt, reviews))
                for batch_id, prompt, reviews in requests
            ]
            response_arrays = pa.array(responses, response_type).flatten()
            yield pa.record_batch(
                [*chunk.select(input_cols).columns, *response_arrays],
                [*input_cols, *_RESPONSE_SCHEMA.names],
            )

    partitioned = batches.repartition(rate_limit.lanes) if rate_limit else batches
    schema = StructType(batches.schema.fields + _RESPONSE_SCHEMA.fields)
    return partitioned.withColumn("prompt", build_prompt(col("reviews"))).mapInArrow(
        process_partition, schema
    )


def supports_response_cache(cache_dir: str) -> bool:
    """Check whether Arrow, which writes the cache, supports the directory's file system."""
    try:
        _ResponseCache(cache_dir)
    except (pa.ArrowException, OSError):
        return False
    return True


def _slice_batches(
    record_batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for record_batch in record_batches:
        for start in range(0, record_batch.num_rows, max_rows):
            yield record_batch.slice(start, max_rows)


class _ResponseCache:
    """A cache with one file per model response, keyed by batch ID and prompt hash."""

    def __init__(self, cache_dir: str):
        uri = quote(cache_dir.replace("s3a://", "s3://", 1), safe=":/@")
        self._files, self._folder = FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)

    def find(self, batch_id: int, request: ModelRequest) -> tuple[datetime, str] | None:
        path = self._path(batch_id, request)
        if self._files.get_file_info(path).type != FileType.File:
            return None
        with self._files.open_input_stream(path) as stream:
            called_at, response = json.loads(stream.read())
        return (
            (datetime.fromisoformat(called_at), response)
            if isinstance(response, str)
            else None
        )

    def add(
        self, batch_id: int, request: ModelRequest, called_at: datetime, response: str
    ) -> None:
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps([called_at.isoformat(), response]).encode())
        self._files.move(temp_path, self._path(batch_id, request))

    def _path(self, batch_id: int, request: ModelRequest) -> str:
        prompt_hash = hashlib.sha256(request.prompt.encode()).hexdigest()
        return f"{self._folder}/{batch_id}-{prompt_hash}.json"


@dataclass(frozen=True)
class _ModelClient:
    """A per-task model client with rate limiting, retries and optional response caching."""

    model: Model
    seconds_per_call: float
    back_off: Sequence[float]
    receipts: _ResponseCache | None

    def answer(
        self, batch_id: int, request: ModelRequest
    ) -> tuple[datetime, str | None, str | None]:
        if self.receipts and (cached := self.receipts.find(batch_id, request)):
            return *cached, None
        for delay in (0, *self.back_off):
            time.sleep(delay)
            called_at = datetime.now(timezone.utc)
            with self._paced():
                try:
                    response = self.model(request)
                except Exception as exc:
                    error = repr(exc)
                else:
                    return called_at, *self._accept(
                        batch_id, request, called_at, response
                    )
        return called_at, None, error

    def _accept(
        self,
        batch_id: int,
        request: ModelRequest,
        called_at: datetime,
        response: object,
    ) -> tuple[str | None, str | None]:
        if not isinstance(response, str):
            return None, f"The model returned {type(response).__name__}, not text"
        # Replace unpaired surrogates (e.g. from a truncated response), which UTF-8 can't encode.
        response = response.encode(errors="replace").decode()
        if self.receipts:
            self.receipts.add(batch_id, request, called_at, response)
        return response, None

    @contextmanager
    def _paced(self) -> Iterator[None]:
        next_call_at = time.monotonic() + self.seconds_per_call
        yield
        time.sleep(max(0.0, next_call_at - time.monotonic()))
