"""Load request parameters and their validation."""

from collections.abc import Iterable
from dataclasses import dataclass

from bureaumill.errors import RequestError
from bureaumill.layouts.dated import Layout
from bureaumill.layouts.profiles import Profile, get_profile
from bureaumill.operators.window import MonthWindow

APPEND = "append"
REPLACE = "replace"
MODES = (APPEND, REPLACE)


@dataclass(frozen=True)
class LoadRequest:
    """A request to build ``tables`` of a profile from the reports dated within a window.

    Append mode adds rows to the existing data. Replace mode overwrites the window's month
    partitions. A raw header lists the match flags for ``tables`` and for ``built_before``, the
    tables that another job already built from the same reports.
    """

    profile: Profile
    window: MonthWindow
    tables: tuple[str, ...]
    mode: str = APPEND
    built_before: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.tables:
            raise RequestError("a load needs at least one table")
        if self.mode not in MODES:
            raise RequestError(f"unknown mode {self.mode!r}; choose from {MODES}")
        if unknown := [
            name for name in self.tables if name not in self.profile.table_names
        ]:
            raise RequestError(
                f"the {self.profile.name} profile has no table {unknown}"
            )

    @classmethod
    def of(
        cls,
        profile: Profile,
        window: MonthWindow,
        segment_tables: Iterable[str] | None = None,
        header: bool = True,
        mode: str = APPEND,
    ) -> "LoadRequest":
        """Create a request for the given segment tables (default: all) and optionally the header."""
        selected = profile.tables if segment_tables is None else segment_tables
        names = [
            *map(profile.table_named, selected),
            *(profile.report_tables if header else ()),
        ]
        return cls(profile, window, tuple(dict.fromkeys(names)), mode)

    def to_dict(self) -> dict:
        """Serialise the request to a dict of plain values."""
        months = self.window.months
        return {
            "profile_name": self.profile.name,
            "options": list(self.profile.options),
            "layouts": [layout.to_dict() for layout in self.profile.layouts],
            "first_month": months[0],
            "last_month": months[-1],
            "tables": list(self.tables),
            "mode": self.mode,
            "built_before": list(self.built_before),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "LoadRequest":
        """Deserialise a request from the output of :meth:`to_dict`."""
        layouts = map(Layout.from_dict, data.get("layouts", ()))
        return cls(
            get_profile(data["profile_name"]).extended(data["options"], layouts),
            MonthWindow.parse(data["first_month"], data["last_month"]),
            tuple(data["tables"]),
            data["mode"],
            tuple(data["built_before"]),
        )
