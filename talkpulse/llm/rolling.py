"""64-bit fingerprints of many stretches of a byte string at once."""

from __future__ import annotations

import numpy as np

_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_up = _down = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse; longer texts extend them."""
    global _up, _down
    if len(_up) < n:
        grown = (np.full(2 * n, factor, np.uint64) for factor in (_STEP, pow(_STEP, -1, 2**64)))
        _up, _down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), g]), dtype=np.uint64) for g in grown)
    return _up[:n], _down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit numbers that spreads near ones apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Prefix sums over ``letters`` (bytes), from which any stretch's fingerprint follows."""

    def __init__(self, letters: np.ndarray):
        up, self.down = _powers(len(letters) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[letters] * up[:-1], dtype=np.uint64)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        """Fingerprints of all stretches of ``size`` bytes, by start."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def fingerprints(letters: np.ndarray, size: int, block: int = 1 << 18) -> np.ndarray:
    """Fingerprints of all stretches of ``size`` bytes, by start; prefix sums of one block are held at a time."""
    blocks = (Rolling(letters[at : at + block + size - 1]).every(size) for at in range(0, len(letters) - size + 1, block))
    return np.concatenate([np.empty(0, np.uint64), *blocks])
