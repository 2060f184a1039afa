"""Document fingerprints that follow edit distance: order MinHash.

A text is cut into overlapping k-mers of characters, each numbered by how often it came
before. Each of many hash functions picks the few k-mers it values least and keeps them
in the order of the text; a hash of that tuple is one mark. Two texts agree in a mark if
they share those k-mers in the same order, so moved passages count as edits too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 8
TUPLE = 2
MARKS = 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def numbered_kmers(text: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all k-mers, each with its occurrence number; a shorter text is one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    k = min(k, len(codes))
    if not k:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    kmers = np.zeros(len(codes) - k + 1, dtype=np.uint64)
    for j in range(k):
        kmers *= np.uint64(0x9E3779B97F4A7C15)
        kmers += codes[j : len(codes) - k + 1 + j]
    kmers = _mixed(kmers)
    low = np.uint64((1 << len(kmers).bit_length()) - 1)  # the low bits make room for the position
    ordered = np.sort(kmers & ~low | np.arange(len(kmers), dtype=np.uint64))
    position = (ordered & low).astype(np.int64)
    at = np.arange(len(kmers))
    new = np.concatenate(([True], (ordered[1:] & ~low) != (ordered[:-1] & ~low)))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return position, _mixed(kmers[position] + occurrence.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def order_minhash(text: str, k: int = KMER, size: int = TUPLE, marks: int = MARKS) -> np.ndarray:
    """The 16-bit marks of a text; all zero for an empty one."""
    position, value = numbered_kmers(text, k)
    if not len(value):
        return np.zeros(marks, dtype=">u2")
    seeds = _mixed(np.arange(1, 2 * marks + 1, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)).astype(np.uint32)
    flip, factor = seeds[:marks, None], seeds[marks:, None] | np.uint32(1)
    short, size = (value >> np.uint64(32)).astype(np.uint32), min(size, len(value))
    every, hashes, columns = np.arange(marks), [], []
    for at in range(0, len(short), 4096):
        hashed = (short[at : at + 4096] ^ flip) * factor
        for _ in range(min(size, hashed.shape[1])):
            column = hashed.argmin(axis=1)
            hashes.append(hashed[every, column])
            columns.append(column + at)
            hashed[every, column] = 0xFFFFFFFF
    order = np.argsort(np.stack(hashes, axis=1), axis=1, kind="stable")[:, :size]
    least = np.take_along_axis(np.stack(columns, axis=1), order, axis=1)
    least = np.take_along_axis(least, np.argsort(position[least], axis=1), axis=1)
    mark = np.zeros(marks, dtype=np.uint64)
    for j in range(size):
        mark = _mixed(mark * np.uint64(3) + value[least[:, j]])
    return (mark >> np.uint64(48)).astype(">u2")


def fingerprint(text: str | Column, k: int = KMER, size: int = TUPLE, marks: int = MARKS) -> Column:
    """Fingerprint of a text column: four hexadecimal digits per mark. A NULL text counts as empty.

    Equal texts have equal fingerprints. Call ``ship_package`` before using it on a cluster.
    """

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([order_minhash(t, k, size, marks).tobytes().hex() for t in texts], dtype=object)

    return compute(F.coalesce(text, F.lit("")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of marks in which two fingerprints of the same settings agree, from 0 to 1; NULL if one is NULL."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        marks = [np.frombuffer(bytes.fromhex(x), dtype=np.uint16) == np.frombuffer(bytes.fromhex(y), dtype=np.uint16)
                 if x is not None and y is not None else None for x, y in zip(left, right)]
        return pd.Series([None if m is None else float(m.mean()) for m in marks], dtype="float64")

    return compare(a, b)
