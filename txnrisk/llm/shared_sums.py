"""Sums over keys that many blocks hold, sent back to every block that asks.

A block is a group of documents that one task handles.  It sends each of its distinct
keys once, with its own amounts, so a key that every document has costs one entry a
block.  Keys are hashes and are dealt by value into parts of equal width: no part
grows with the frequency of a key, and a part is small enough for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Amounts are whole multiples of one in ``STEPS``, so that sums are exact in any order.
STEPS = 1024
#: ``keys`` are steps between ascending 64-bit hashes; ``amounts`` has one or more rows of numbers over them.
ASKS = "name string, part long, block long, wanted boolean, keys binary, amounts binary"
#: ``sums`` has the shape of the amounts; the bits of ``mine`` mark keys that no other block has as its own.
ANSWERS = "name string, part long, block long, sums binary, mine binary"


def pack(values: np.ndarray) -> bytes:
    """The size of an array in bytes, then its compressed bytes: all first bytes first, as these are alike."""
    # Copying the turned array whole is many times faster than ``tobytes`` on it.
    planes = np.ascontiguousarray(np.ascontiguousarray(values).ravel().view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(value: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """The flat array whose ``pack`` is ``value``."""
    buffer = value.as_buffer()
    planes = pa.decompress(buffer.slice(8), int.from_bytes(buffer.slice(0, 8), "little"), "zstd")
    return np.stack(np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1), axis=1).ravel().view(dtype)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending hashes as their steps."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(value: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpack(value, np.uint64), dtype=np.uint64)


def pack_amounts(amounts: np.ndarray) -> bytes:
    """Amounts as whole numbers, whose high bytes are mostly zero."""
    return pack((amounts * STEPS).astype(np.int64))


def unpack_amounts(value: pa.BinaryScalar, rows: int) -> np.ndarray:
    return unpack(value, np.int64).reshape(rows, -1) / STEPS


def one_of_each(kinds: np.ndarray, n: int) -> np.ndarray:
    """A position of each of the kinds 0 .. n-1; much faster than asking a sort for the first."""
    at = np.zeros(n, np.int64)
    at[kinds] = np.arange(len(kinds))
    return at


def ask(name: str, block: int, keys: np.ndarray, amounts: np.ndarray, parts: int,
        wanted: bool = True) -> Iterator[pa.RecordBatch]:
    """Rows of ``ASKS`` for the distinct, ascending ``keys`` of one block; no answer comes unless ``wanted``."""
    part = np.minimum(keys // np.uint64((2 ** 64 - 1) // parts), np.uint64(parts - 1)).astype(np.int64)
    at = np.flatnonzero(np.diff(part, prepend=-1))
    cuts = list(zip(at, np.append(at, len(keys))[1:]))
    amounts = np.atleast_2d(amounts)
    n = len(cuts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([name] * n, pa.string()), pa.array(part[at]), pa.array([block] * n, pa.int64()),
         pa.array([wanted] * n, pa.bool_()),
         pa.array([pack_keys(keys[a:b]) for a, b in cuts], pa.binary()),
         pa.array([pack_amounts(amounts[:, a:b]) for a, b in cuts], pa.binary())],
        names=["name", "part", "block", "wanted", "keys", "amounts"])


def told(sums: pa.BinaryScalar, mine: pa.BinaryScalar, rows: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """One answer: sums (``rows`` x keys) and marks."""
    sums = unpack_amounts(sums, rows)
    return sums, np.unpackbits(np.frombuffer(mine.as_buffer(), np.uint8), count=sums.shape[1]).astype(bool)


def _sum_part(asks: pa.Table, tell: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
    keys = [unpack_keys(k) for k in asks["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    amounts = np.concatenate([unpack(a, np.int64).reshape(-1, len(k)) for a, k in zip(asks["amounts"], keys)], axis=1) / STEPS
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = tell(np.stack([np.bincount(at, row, len(distinct)) for row in amounts]))
    mine = np.zeros(len(at), bool)
    mine[one_of_each(at, len(distinct))] = True
    cuts = [slice(b - len(k), b) for k, b in zip(keys, ends)]
    out = asks.select(["name", "part", "block"])
    out = out.append_column("sums", pa.array([pack_amounts(sums[:, at[cut]]) for cut in cuts], pa.binary()))
    out = out.append_column("mine", pa.array([np.packbits(mine[cut]).tobytes() for cut in cuts], pa.binary()))
    return out.filter(asks["wanted"])


def answers(asks: DataFrame, tell: Callable[[np.ndarray], np.ndarray] = lambda sums: sums) -> DataFrame:
    """Add up the amounts of each key over all blocks, by ``name``; ``tell`` cuts the sums down to what is needed."""
    return asks.groupBy("name", "part").applyInArrow(lambda part: _sum_part(part, tell), ANSWERS)


def answer(table: pa.Table, name: str, rows: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """What one block was told under ``name``: sums (``rows`` x keys) and marks, in the order of its keys."""
    table = table.filter(pc.equal(table["name"], name)).sort_by("part")
    found = [(np.empty((rows, 0)), np.empty(0, bool)), *(told(s, m, rows) for s, m in zip(table["sums"], table["mine"]))]
    return np.concatenate([s for s, _ in found], axis=1), np.concatenate([m for _, m in found])
