"""Settings shared by the load job, the marts and the reports."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    """The provider and country the marts report on, and the as-of date for age calculations.

    Output columns keep their ``gmail_`` and ``_germany`` names regardless of these values, so
    tables written with different settings have the same schema.
    """

    provider: str = "gmail.com"
    country: str = "Germany"
    as_of: date = field(default_factory=date.today)

    @classmethod
    def from_environment(cls) -> Settings:
        """Read VEILMART_PROVIDER, VEILMART_COUNTRY and VEILMART_AS_OF, using defaults if unset."""
        as_of = os.environ.get("VEILMART_AS_OF")
        return cls(
            os.environ.get("VEILMART_PROVIDER", cls.provider),
            os.environ.get("VEILMART_COUNTRY", cls.country),
            date.fromisoformat(as_of) if as_of else date.today(),
        )
