"""Task parameters of the session reports.

A task names a date range (required, inclusive) and an optional user cohort.
Every optional predicate is off when its value is missing, None or empty; an age
range is on only when both bounds are given.  Values are validated on the
driver before any data is read, and reach the plan as typed literals.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field, replace
from typing import Any, Iterable

DEFAULT_TASK_ID = "session-report"

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def check_day(value: Any, name: str) -> str:
    """Return ``value`` as ``yyyy-MM-dd`` text, raising when it is not a real day."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return value.isoformat()
    if not isinstance(value, str) or not _DAY.fullmatch(value):
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}")
    try:
        _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real day: {value!r}") from exc
    return value


def _text_list(value: Any) -> tuple[str, ...]:
    """Comma-separated text or an iterable, as exact items; empty items are dropped."""
    if value is None:
        return ()
    items = value.split(",") if isinstance(value, str) else list(value)
    items = [str(item) for item in items if item is not None]
    # A value of separators only is still a predicate: it asks for empty text, not for everything.
    return tuple(item for item in items if item != "") or tuple(items[:1] if value != "" else ())


def _int_list(value: Any) -> tuple[int, ...]:
    out = []
    for item in _text_list(value):
        text = item.strip()
        if text == "":
            continue
        out.append(int(text))
    if not out and value is not None and value != "" and _text_list(value):
        raise ValueError(f"no id in {value!r}")
    return tuple(out)


def _opt_int(value: Any, name: str) -> int | None:
    if value is None or (isinstance(value, str) and value.strip() == ""):
        return None
    if isinstance(value, bool):
        raise ValueError(f"{name} must be an integer")
    return int(value)


def _opt_text(value: Any) -> str | None:
    if value is None or value == "":
        return None
    return str(value)


@dataclass(frozen=True)
class TaskParams:
    """One session-report task: a required date range plus cohort predicates."""

    start_date: str
    end_date: str
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()
    taskid: str = DEFAULT_TASK_ID
    target_page_flow: tuple[int, ...] = field(default=(1, 2, 3, 4, 5, 6, 7))

    def __post_init__(self) -> None:
        object.__setattr__(self, "start_date", check_day(self.start_date, "start_date"))
        object.__setattr__(self, "end_date", check_day(self.end_date, "end_date"))
        if self.start_date > self.end_date:
            raise ValueError(f"start_date {self.start_date} is after end_date {self.end_date}")
        object.__setattr__(self, "start_age", _opt_int(self.start_age, "start_age"))
        object.__setattr__(self, "end_age", _opt_int(self.end_age, "end_age"))
        object.__setattr__(self, "professionals", _text_list(self.professionals))
        object.__setattr__(self, "cities", _text_list(self.cities))
        object.__setattr__(self, "sex", _opt_text(self.sex))
        object.__setattr__(self, "keywords", _text_list(self.keywords))
        object.__setattr__(self, "category_ids", _int_list(self.category_ids))
        object.__setattr__(self, "target_page_flow", _int_list(self.target_page_flow))
        if not isinstance(self.taskid, str) or self.taskid == "":
            raise ValueError("taskid must be non-empty text")

    @property
    def age_active(self) -> bool:
        """The age predicate applies only when both bounds are set."""
        return self.start_age is not None and self.end_age is not None

    def with_dates(self, start_date: Any, end_date: Any) -> "TaskParams":
        return replace(self, start_date=start_date, end_date=end_date)

    @classmethod
    def from_mapping(cls, values: dict[str, Any]) -> "TaskParams":
        """Build from a mapping using either snake_case or the camelCase task keys.

        Missing, None and empty values all switch a predicate off; the two dates
        are required.
        """
        aliases = {
            "startDate": "start_date",
            "endDate": "end_date",
            "startAge": "start_age",
            "endAge": "end_age",
            "categoryIds": "category_ids",
            "targetPageFlow": "target_page_flow",
            "taskId": "taskid",
            "task_id": "taskid",
        }
        kwargs: dict[str, Any] = {}
        for key, value in values.items():
            name = aliases.get(key, key)
            if name not in cls.__dataclass_fields__:
                raise ValueError(f"unknown task parameter {key!r}")
            kwargs[name] = value
        for required in ("start_date", "end_date"):
            if kwargs.get(required) in (None, ""):
                raise ValueError(f"{required} is required")
        if kwargs.get("taskid") in (None, ""):
            kwargs.pop("taskid", None)
        if kwargs.get("target_page_flow") in (None, ""):
            kwargs.pop("target_page_flow", None)
        return cls(**kwargs)


def default_params(**overrides: Any) -> TaskParams:
    """The shipped task: September 2019, ages 20 to 50, no other predicate."""
    base: dict[str, Any] = dict(start_date="2019-09-01", end_date="2019-09-30", start_age=20, end_age=50)
    base.update(overrides)
    return TaskParams(**base)


def days_between(start_date: str, end_date: str) -> Iterable[str]:
    day = _dt.date.fromisoformat(start_date)
    last = _dt.date.fromisoformat(end_date)
    while day <= last:
        yield day.isoformat()
        day += _dt.timedelta(days=1)
