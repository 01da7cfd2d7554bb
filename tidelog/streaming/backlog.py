"""Process a backlog of folder loads in bounded micro-batches.

Spark's per-trigger limits work on files, so they could split a load and deliver a key's records
out of order. Instead, a lagging stream is run on a few whole loads at a time, using the same
checkpoint, before it is started on the full log.
"""

import itertools
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import functions as F

from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog

LoadsByInput = dict[str, list[str]]


@dataclass(frozen=True)
class RateLimitedInput:
    """An input log limited to `max_loads` per step and `max_bytes` per micro-batch.

    A micro-batch always admits one load of any size. Without `max_bytes`, its size is unlimited.
    """

    log: FolderLog
    max_bytes: int | None
    max_loads: int | None = None


def plan_backlog_batches(
    inputs: Mapping[str, RateLimitedInput], checkpoint: Folder
) -> list[LoadsByInput]:
    """Plan each input's loads per micro-batch, leaving a remainder that fits in one more batch.

    `max_loads` alone determines which loads are grouped into a step across inputs. Loads beyond
    `max_bytes` are deferred to extra micro-batches, which all run before the next step. Deferred
    loads are recorded in the checkpoint folder, so that this ordering survives a restart.
    """
    deferred_dir = checkpoint / "put-off"
    resumed_step = {}
    load_chunks = []
    for name, source in inputs.items():
        unread = _list_unread_loads(source.log, checkpoint)
        deferred = set((deferred_dir / name).names())
        resumed_step[name] = list(itertools.takewhile(deferred.__contains__, unread))
        remaining = unread[len(resumed_step[name]) :]
        step_size = source.max_loads or max(len(remaining), 1)
        load_chunks.append(
            [remaining[i : i + step_size] for i in range(0, len(remaining), step_size)]
        )

    batches = []
    for step in (resumed_step, *_zip_chunks(inputs, load_chunks)):
        step_batches = _zip_chunks(
            inputs, (_chunk_loads_by_size(inputs[name], step[name]) for name in inputs)
        )
        for batch, name in itertools.product(step_batches[1:], inputs):
            for load in batch[name]:
                (deferred_dir / name / load).create()
        batches += step_batches
    return batches[:-1]


def _zip_chunks(
    names: Collection[str], chunks: Iterable[Iterable[list[str]]]
) -> list[LoadsByInput]:
    """Zip the inputs' chunks by position, padding shorter inputs with empty lists."""
    zipped = itertools.zip_longest(*chunks, fillvalue=[])
    return [dict(zip(names, loads, strict=True)) for loads in zipped]


def _chunk_loads_by_size(
    source: RateLimitedInput, loads: list[str]
) -> Iterator[list[str]]:
    """Split `loads` into consecutive chunks at the input's `max_bytes` limit."""
    chunk, chunk_bytes = [], 0
    for load in loads:
        size = source.log.load_folder(load).size()
        if chunk and source.max_bytes and chunk_bytes + size > source.max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(load)
        chunk_bytes += size
    if chunk:
        yield chunk


def _list_unread_loads(log: FolderLog, checkpoint: Folder) -> list[str]:
    """List the unread loads in write order."""
    checkpointed = _get_checkpointed_loads(log, checkpoint)
    unread = (load for load in log.loads() if load not in checkpointed)
    return sorted(unread, key=lambda load: log.load_folder(load).modified_at())


def _get_checkpointed_loads(log: FolderLog, checkpoint: Folder) -> set[str]:
    """Return the loads with files listed in the checkpoint. Missing one only costs an empty step."""
    sources = checkpoint / "sources"
    paths = [
        (sources / index).path for index in sources.names() if (sources / index).names()
    ]
    if not paths:
        return set()
    load = F.regexp_extract(
        "value", rf"{re.escape(log.folder.uri_path())}/load=([\w-]+)/", 1
    )
    return {
        name
        for (name,) in checkpoint.spark.read.text(paths)
        .select(load)
        .distinct()
        .collect()
    }
