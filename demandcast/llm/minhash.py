"""Signatures of sets from one hash of each element: minima by bucket, and parity bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SEED = 42
PARITY_BITS = 512


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range (finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def substitutes(buckets: int) -> np.ndarray:
    """For each bucket, an order of all buckets, itself first, in which to look for a minimum."""
    order = np.argsort(np.random.default_rng(SEED).random((buckets, buckets)), axis=1)
    place = np.argmax(order == np.arange(buckets)[:, None], axis=1)
    order[np.arange(buckets), place] = order[:, 0]
    order[:, 0] = np.arange(buckets)
    return order


def bucket_minima(hashes: np.ndarray, set_of: np.ndarray, sets: int, buckets: int,
                  order: np.ndarray) -> np.ndarray:
    """Minima of ``sets`` sets by bucket; ``hashes`` are well mixed, ``set_of`` says whose they are.

    Two sets have equal minima in a bucket with the probability of their
    Jaccard similarity. An empty bucket takes the minimum of the first filled
    one in its ``order`` (see ``substitutes``), which keeps that so for small sets.
    Every set has an element.
    """
    bucket = ((hashes >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
    minima = np.full(sets * buckets, EMPTY)
    np.minimum.at(minima, set_of * buckets + bucket.astype("i8"), hashes << np.uint64(24))
    minima = minima.reshape(sets, buckets)
    filled = minima != EMPTY
    rows = np.flatnonzero(~filled.all(axis=1))
    own, step = minima[rows], 0
    out = own.copy()
    open_rows = np.arange(len(rows))
    while len(open_rows):
        step += 1
        part = out[open_rows]
        part = np.where(part == EMPTY, own[open_rows][:, order[:, step]], part)
        out[open_rows] = part
        open_rows = open_rows[(part == EMPTY).any(axis=1)]
    minima[rows] = out
    return minima


def parity_sketches(hashes: np.ndarray, set_of: np.ndarray, sets: int) -> np.ndarray:
    """For each set PARITY_BITS bits: whether an odd number of its elements fall on them.

    Two sets differ in about as many bits as they have elements that only one of them has.
    """
    place = (hashes >> np.uint64(20)) % np.uint64(PARITY_BITS)
    odd = np.bincount(set_of * PARITY_BITS + place.astype("i8"), minlength=sets * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(sets, -1), axis=1, bitorder="little").view("i8")


def list_column(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype="i4") * values.shape[1], values.ravel())
