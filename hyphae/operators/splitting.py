"""Deterministic, hash-based random splits.

Each row is assigned to a split by a hash of its key. Exact split sizes only require each split's
boundary hash, which is found from histogram counts, so the rows are never sorted or shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from hyphae.functions.draws import SEED, draw, uniform
from hyphae.operators.columns import count_values, unpivot_values
from hyphae.session import get_int_setting

THREE_WAY_FRACTIONS = {"test": 0.2, "validation": 0.1}

# Each stratum adds several conditions to the query plan, so the number of strata is capped.
STRATA_SETTING = "spark.hyphae.maxStrata"
DEFAULT_STRATA = 64
_BITS_PER_PASS = 8
_LISTED_DRAWS = 20_000


def side(df: DataFrame, name: str | int) -> DataFrame:
    """Return the rows assigned to the named split."""
    return df.filter(col("split") == name)


def split_by_hash(
    key: Sequence[str],
    holdout_fractions: Mapping[str | int, float],
    rest: str | int = "train",
    seed: int = SEED,
    purpose: str = "split",
) -> Column:
    """Assign a split with the given probabilities by hashing the key, independently of other rows."""
    uniform_value = uniform(key, purpose, seed)
    upper_bounds = accumulate(holdout_fractions.values())
    return coalesce(
        *(
            when(uniform_value < bound, s)
            for s, bound in zip(holdout_fractions, upper_bounds)
        ),
        lit(rest),
    )


def split_exactly(
    df: DataFrame,
    key: Sequence[str],
    holdout_fractions: Mapping[str | int, float],
    stratify: str | None = None,
    seed: int = SEED,
    rest: str | int = "train",
) -> DataFrame:
    """Add `split`, with exactly ceil(fraction * n) rows per holdout and the remainder in `rest`.

    With `stratify`, each value of that column is represented proportionally in every holdout
    split, to within one row. The key must be unique.
    """
    row_hash = draw(key, "split", seed)
    stratum = col(stratify) if stratify else lit(0)
    hashes = df.select(stratum.alias("stratum"), row_hash.alias("ticket"))
    histograms = _compute_initial_histograms(hashes)
    sizes = {name: histogram.total() for name, histogram in histograms.items()}

    boundaries = []
    allocated = Counter()
    for split_name, fraction in holdout_fractions.items():
        for name, quota in allocate_to_strata(fraction, sizes).items():
            if quota and allocated[name] < sizes[name]:
                allocated[name] = min(allocated[name] + quota, sizes[name])
                boundaries.append(
                    _SplitBoundarySearch(split_name, name, rank=allocated[name])
                )
                boundaries[-1].narrow(histograms[name], 64 - _BITS_PER_PASS)
    _find_split_boundaries(hashes, boundaries)

    split_cases = [
        when(
            stratum.eqNullSafe(boundary.stratum) & (row_hash <= boundary.prefix),
            boundary.side,
        )
        for boundary in boundaries
    ]
    return df.withColumn("split", coalesce(*split_cases, lit(rest)))


def allocate_to_strata(
    fraction: float, sizes: Mapping[object, int]
) -> dict[object, int]:
    """Allocate ceil(fraction * total) rows across strata in proportion to their sizes.

    Each stratum starts with floor(fraction * size) rows. The remainder goes to the strata furthest
    below their proportional share of the rounded total, which keeps every quota within one row of
    both that share and fraction * size.
    """
    exact_fraction = Fraction(str(fraction))
    total = sum(sizes.values())
    target_count = math.ceil(exact_fraction * total)
    quotas = {name: math.floor(exact_fraction * size) for name, size in sizes.items()}
    rounded_down = [
        name for name, size in sizes.items() if quotas[name] < exact_fraction * size
    ]
    rounded_down.sort(
        key=lambda name: (quotas[name] * total - target_count * sizes[name], repr(name))
    )
    for name in rounded_down[: target_count - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


@dataclass
class _SplitBoundarySearch:
    """Radix selection state for finding a split's upper boundary hash within a stratum.

    The boundary is at position `rank` (1-based) among the `candidates` hashes whose bits above
    `shift` equal `prefix`.
    """

    side: str
    stratum: object
    rank: int
    prefix: int = 0
    shift: int = 64
    candidates: int = 0

    def narrow(self, histogram: Mapping[int, int], shift: int) -> None:
        """Narrow the search to the histogram bucket that contains the boundary hash."""
        for prefix, count in sorted(histogram.items()):
            if self.rank <= count:
                self.prefix, self.shift, self.candidates = prefix, shift, count
                return
            self.rank -= count
        raise RuntimeError("the rows changed while they were being split")

    @property
    def next_shift(self) -> int:
        return 0 if self.candidates <= _LISTED_DRAWS else self.shift - _BITS_PER_PASS


def _compute_initial_histograms(hashes: DataFrame) -> dict[object, Counter]:
    """Build a histogram of the hashes' most significant bits for each stratum."""
    max_strata = get_int_setting(hashes.sparkSession, STRATA_SETTING, DEFAULT_STRATA)
    max_buckets = max_strata * 2**_BITS_PER_PASS
    buckets = hashes.groupBy(
        "stratum", shiftright("ticket", 64 - _BITS_PER_PASS)
    ).count()
    histograms: dict[object, Counter] = {}
    for stratum, prefix, count in buckets.take(max_buckets + 1):
        histograms.setdefault(stratum, Counter())[prefix] = count
    if len(histograms) > max_strata:
        raise ValueError(
            f"cannot stratify by more than {max_strata} classes; raise {STRATA_SETTING}"
        )
    return histograms


def _find_split_boundaries(
    hashes: DataFrame, searches: Sequence[_SplitBoundarySearch]
) -> None:
    """Narrow all searches together, one aggregation per pass, until each resolves to a full hash."""
    while pending := {
        str(i): search for i, search in enumerate(searches) if search.shift
    }:
        next_prefixes = {
            search_id: when(
                col("stratum").eqNullSafe(search.stratum)
                & (shiftright("ticket", search.shift) == search.prefix),
                shiftright("ticket", search.next_shift),
            )
            for search_id, search in pending.items()
        }
        prefix_counts = count_values(
            unpivot_values(hashes, [], next_prefixes).dropna()
        ).collect()
        for search_id, search in pending.items():
            search.narrow(
                {
                    prefix: n
                    for row_search_id, prefix, n in prefix_counts
                    if row_search_id == search_id
                },
                search.next_shift,
            )
