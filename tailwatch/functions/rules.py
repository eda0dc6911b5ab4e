"""The four anomaly rules, shared by every report, history job and stream that applies them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A threshold on one measure in aviation units; ``sign`` is -1 when lower values are more severe."""

    name: str
    wording: str
    measure: str
    sign: int
    threshold: int
    choices: range

    @property
    def label(self) -> str:
        """The rule name with its configured threshold."""
        return f"{self.name} ({self.wording.format(self.threshold)})"

    @property
    def severity(self) -> Column:
        """The measure, sign-adjusted so that higher values are more severe."""
        return F.col(self.measure) * self.sign

    @property
    def broken(self) -> Column:
        """Whether a row's severity meets or exceeds the threshold; null if its measure is null."""
        return self.severity >= self.threshold


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds: descent and climb in ft/min, overspeed in knots and ceiling in feet."""

    descent: int = 2500
    climb: int = 3000
    overspeed: int = 650
    ceiling: int = 50000

    @property
    def rules(self) -> list[Rule]:
        """The anomaly rules configured with these thresholds."""
        return [
            Rule(
                "Steep descent",
                "< -{} fpm",
                "vertical_rate_fpm",
                -1,
                self.descent,
                range(1000, 6001, 250),
            ),
            Rule(
                "Steep climb",
                "> {} fpm",
                "vertical_rate_fpm",
                1,
                self.climb,
                range(1000, 6001, 250),
            ),
            Rule(
                "Overspeed",
                "≥ {} kts",
                "speed_kts",
                1,
                self.overspeed,
                range(400, 801, 10),
            ),
            Rule(
                "Extreme altitude",
                "≥ {} ft",
                "altitude_ft",
                1,
                self.ceiling,
                range(40000, 60001, 1000),
            ),
        ]

    def rule(self, name: str) -> Rule:
        """Look up a rule by name."""
        return {rule.name: rule for rule in self.rules}[name]

    def each_broken(self, value_fn: Callable[[Rule], Column | str]) -> Column:
        """Return an array containing ``value_fn(rule)`` for every rule that a row violates."""
        violations = [
            F.when(rule.broken, F.array(F.lit(value_fn(rule)))).otherwise(F.array())
            for rule in self.rules
        ]
        return F.concat(*violations)


DEFAULT_THRESHOLDS = Thresholds()
