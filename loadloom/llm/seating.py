"""Gibbs updates for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish, so the sampler resamples all
customers of a dish at once and stores only that count. With ``c`` customers, the probability of ``t`` tables is
proportional to ``S(c, t) * weight**t``, where ``S`` is the generalised Stirling number for the discount. The weight
is the dish's parent probability times one auxiliary gamma variable per restaurant. Given these, all dishes are
conditionally independent. See Y. W. Teh, "A Bayesian interpretation of interpolated Kneser-Ney" (2006).

Random numbers are deterministic functions of 64-bit seeds, so every task samples the same seating for a given dish.
"""

from dataclasses import dataclass

import numpy as np

from loadloom.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, mix64

# Table counts are sampled exactly up to this many customers, and from a saddle-point approximation above it.
_MAX_TABULATED_CUSTOMERS = 64


def reseed(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Derive seeds for ``stream`` that are independent of those of any other stream."""
    return mix64(seeds + np.uint64((stream + 1) * int(GOLDEN_GAMMA) % 2**64))


def draw_uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Draw one uniform sample per seed from the open interval (0, 1)."""
    return ((reseed(seeds, stream) >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def draw_gamma(seeds: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Draw one unit-scale gamma sample per seed, using Marsaglia-Tsang rejection sampling."""
    samples, pending, stream = (
        draw_uniform(seeds, 0) ** (1 / shapes),
        np.arange(len(seeds)),
        1,
    )
    while len(pending):
        u_radius, u_angle, u_accept = (
            draw_uniform(seeds[pending], stream + offset) for offset in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(np.pi * u_angle)
        mode = shapes[pending] + 2 / 3
        root = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100)
        cube = root * root * root
        accepted = np.log(u_accept) < normal**2 / 2 + mode * (1 - cube + np.log(cube))
        samples[pending[accepted]] *= (mode * cube)[accepted]
        pending, stream = pending[~accepted], stream + 3
    return samples


@dataclass(frozen=True)
class LevelParams:
    """The Pitman-Yor parameters shared by all restaurants at one level."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError("need a discount between 0 and 1 and a positive strength")

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its counts and its restaurant's totals."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_appeal(self, seeds: np.ndarray, total_tables: np.ndarray) -> np.ndarray:
        """Sample each restaurant's auxiliary variable: the new-table weight before applying the parent probability."""
        return self.discount * draw_gamma(
            seeds, self.strength / self.discount + total_tables
        )

    def draw_tables(
        self, seeds: np.ndarray, customers: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and weight."""
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, 1e-30)
        log_stirling = np.zeros(1)
        to_sample = np.flatnonzero(customers > 1)
        counts = np.minimum(customers[to_sample], _MAX_TABULATED_CUSTOMERS + 1).astype(
            np.uint8
        )
        to_sample = to_sample[np.argsort(counts, stable=True)]
        bounds = lengths_to_bounds(np.bincount(counts, minlength=256))
        for count in range(2, _MAX_TABULATED_CUSTOMERS + 1):
            log_existing_table = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            dishes = to_sample[bounds[count] : bounds[count + 1]]
            log_odds = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
                weights[dishes]
            )
            cumulative = np.exp(
                log_odds - log_odds.max(axis=0), dtype=np.float32
            ).cumsum(axis=0)
            tables[dishes] += (
                cumulative < draw_uniform(seeds[dishes], 0) * cumulative[-1]
            ).sum(axis=0)
        to_sample = to_sample[bounds[_MAX_TABULATED_CUSTOMERS + 1] :]
        tables[to_sample] = self._draw_many_tables(
            seeds[to_sample], customers[to_sample], weights[to_sample]
        )
        return tables

    def _draw_many_tables(
        self, seeds: np.ndarray, customers: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample approximate table counts for dishes with many customers.

        The number of tables beyond the first takes its mean and variance from its generating function's saddle point.
        """
        one_minus_discount = 1 - self.discount
        target = np.log(customers / weights)
        logit = np.where(target > 0, target / one_minus_discount, target)
        for _ in range(4):
            log_gap = -np.logaddexp(0, logit)
            saddle = -np.expm1(log_gap)
            logit -= (logit + self.discount * log_gap - target) / (
                1 - self.discount * saddle
            )
        mean = -weights / self.discount * np.expm1(self.discount * log_gap)
        dispersion = np.clip(
            1 - customers * np.exp(log_gap) / (1 - self.discount * saddle) / mean,
            1e-6,
            1,
        )
        extra_tables = dispersion * draw_gamma(
            reseed(seeds, 1), mean / dispersion
        ) + draw_uniform(seeds, 0)
        return np.minimum(1 + extra_tables.astype(np.int64), customers)
