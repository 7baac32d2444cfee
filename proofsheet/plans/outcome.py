"""The result type returned by jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class RuleFailure(Exception):
    """Raised when the data violates a fatal rule."""


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``table``, its metrics (``figures``), and the fatal rule that its input violates, if any."""

    table: DataFrame
    figures: Mapping[str, object] = field(default_factory=dict)
    failed_rule: str | None = None

    def __post_init__(self) -> None:
        for name, value in self.figures.items():
            log.info("%s: %s", name, value)

    def enforce(self) -> DataFrame:
        """Return the table, or raise ``RuleFailure`` if a fatal rule failed."""
        if self.failed_rule is not None:
            raise RuleFailure(self.failed_rule)
        return self.table
