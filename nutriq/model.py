"""A trained model as plain values: seven divisors and a few cluster centres, small enough to serialise with any task."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Scaler:
    """Per-feature scaling divisors, in feature order. A divisor of 0 scales its feature to 0.

    `means` and `point_count` are optional statistics of the training data; scaling does not use them.
    """

    divisors: tuple[float, ...]
    means: tuple[float | None, ...] | None = field(default=None, compare=False)
    point_count: int | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Model:
    """A scaler and the cluster centres in scaled feature space, ordered by cluster id."""

    scaler: Scaler
    cluster_ids: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def of(
        cls,
        scaler: Scaler,
        centres: Iterable[Iterable[float]],
        cluster_ids: Iterable[int] = (),
    ) -> Model:
        """Build a model from any nested sequence of coordinates. Clusters are numbered from 0 by default."""
        coordinates = tuple(tuple(map(float, centre)) for centre in centres)
        return cls(
            scaler, tuple(cluster_ids) or tuple(range(len(coordinates))), coordinates
        )
