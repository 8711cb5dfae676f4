"""Task parameters of the session analysis.

One frozen record holds a task's settings: dates are required and inclusive,
every filter is optional and an unset filter passes every session.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class TaskParams:
    """Parameters of one session-analysis task.

    ``start_date``/``end_date`` bound the log date, both ends included.  The age
    range applies only when both bounds are set.  ``professionals``, ``cities``
    and ``sex`` are exact-match lists on the user's profile; ``keywords`` and
    ``category_ids`` keep sessions sharing at least one element.
    """

    start_date: dt.date
    end_date: dt.date
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] = field(default=(1, 2, 3, 4, 5, 6, 7))

    def __post_init__(self):
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        for name in ("professionals", "cities", "sex", "keywords", "category_ids"):
            value = getattr(self, name)
            if value is not None:
                object.__setattr__(self, name, tuple(value))
        object.__setattr__(self, "target_page_flow", tuple(int(p) for p in self.target_page_flow))
        if self.end_date < self.start_date:
            raise ValueError("end_date is before start_date")
        if len(self.target_page_flow) < 2:
            raise ValueError("a page flow needs at least two pages")
