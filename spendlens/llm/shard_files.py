"""Shard file format for a tokenised corpus, with helpers to read it in training order without Spark.

``shard-000000.bin``, ``shard-000001.bin`` and so on contain only fixed-length sequences of
little-endian token ids. Slot ``n`` is therefore at a known byte offset, and a training run only needs to
checkpoint the slot number to resume. ``layout.json`` is written last and marks the directory as complete.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
from pyarrow import NativeFile, fs

LAYOUT_FILE = "layout.json"
INDEX_FOLDER = "index"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot in the shards."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


@contextmanager
def new_file(directory: str, name: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or retried tasks are safe."""
    file_system, path = _resolve_filesystem(directory)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def write_layout(directory: str, layout: ShardLayout) -> None:
    with new_file(directory, LAYOUT_FILE) as stream:
        stream.write(json.dumps(asdict(layout), indent=2).encode())


def read_layout(directory: str) -> ShardLayout:
    file_system, path = _resolve_filesystem(directory)
    with file_system.open_input_stream(f"{path}/{LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(directory: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order starting at ``first_slot``, using one seek and then sequential reads."""
    (file_system, path), layout = _resolve_filesystem(directory), read_layout(directory)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with file_system.open_input_file(f"{path}/{shard_name(shard)}") as stream:
            stream.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while block := stream.read(256 * layout.stride):
                yield from np.frombuffer(block, layout.dtype).reshape(
                    -1, layout.sequence_length
                )


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop URI to an Arrow file system and path."""
    has_scheme = re.match(r"[a-z][a-z0-9+.-]+:/", directory)
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", directory)
        if has_scheme
        else os.path.abspath(directory)
    )
