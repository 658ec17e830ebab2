"""The years and states that a run covers, shared by every stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

# Fraction of prescribers classified as top spenders, matching a review team's capacity.
TOP_SHARE = Fraction(1, 10)


@dataclass(frozen=True)
class Settings:
    """Run settings for predicting ``label_year`` from ``feature_year`` profiles.

    If ``states`` is not set, no state filter is applied.
    """

    feature_year: int = 2023
    label_year: int = 2024
    states: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.label_year <= self.feature_year:
            raise ValueError("label_year must come after feature_year")

    @property
    def years(self) -> list[int]:
        return [self.feature_year, self.label_year]

    @property
    def years_ahead(self) -> int:
        return self.label_year - self.feature_year

    @property
    def preceding(self) -> Settings:
        """Settings for the previous year pair, whose labels are known as of ``feature_year``."""
        return Settings(
            self.feature_year - self.years_ahead, self.feature_year, self.states
        )

    @property
    def states_label(self) -> str:
        """Comma-separated states for logging, or ``ALL`` if there is no state filter."""
        return ",".join(self.states or ["ALL"])


NATIONAL = Settings()
REGIONAL = Settings(states=("CT", "RI", "DE"))
