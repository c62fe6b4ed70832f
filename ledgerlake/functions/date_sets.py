"""Sets of batch dates encoded as integer bitmasks.

Unlike arrays, bitmasks can be unioned with ``bit_or`` in a plain hash aggregate. When two masks
are disjoint, the larger one contains the latest date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, explode, get, lit, map_from_arrays, when

from ledgerlake.functions.columns import ColumnOrName, column
from ledgerlake.functions.dates import date_array_literal

MAX_DATES = 63


@dataclass(frozen=True)
class DateBitmask:
    """Bitmask expressions over ``dates``, which must be sorted ascending. The empty set is 0."""

    dates: Sequence[date]

    def __post_init__(self) -> None:
        if len(self.dates) > MAX_DATES:
            raise ValueError(f"Take the dates in runs of at most {MAX_DATES}.")

    @property
    def all(self) -> int:
        """The mask containing every date."""
        return (1 << len(self.dates)) - 1

    def only(self, date_col: ColumnOrName) -> Column:
        """Return the single-bit mask for a date."""
        return self._by_date()[column(date_col)]

    def each(self) -> Column:
        """Explode to one row per date, containing the date and its single-bit mask."""
        return explode(self._by_date())

    def first(self, mask: Column) -> Column:
        """Return the earliest date in the mask, or null if it is empty."""
        bit_index = bit_count(mask.bitwiseAND(-mask) - 1)
        return when(mask != 0, get(date_array_literal(self.dates), bit_index))

    @staticmethod
    def before(mask: ColumnOrName, date_bit: ColumnOrName) -> Column:
        """Restrict ``mask`` to dates earlier than the single date encoded by ``date_bit``."""
        return column(mask).bitwiseAND(column(date_bit) - 1)

    @staticmethod
    def share(mask: ColumnOrName, other_mask: ColumnOrName) -> Column:
        """Check whether two masks have a date in common."""
        return column(mask).bitwiseAND(column(other_mask)) != 0

    def _by_date(self) -> Column:
        bits = lit([1 << index for index in range(len(self.dates))]).cast(
            "array<bigint>"
        )
        return map_from_arrays(date_array_literal(self.dates), bits)
