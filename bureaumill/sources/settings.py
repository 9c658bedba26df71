"""Per-profile table settings, persisted in the target so that later jobs inherit them."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from bureaumill.errors import RequestError
from bureaumill.layouts.dated import Layout
from bureaumill.layouts.profiles import PERSISTENT_OPTIONS, Profile
from bureaumill.sources.journal import Journal
from bureaumill.sources.named_tables import TableNaming


class SettingsStore:
    """Append-only, cumulative settings records under ``<target>/settings/<profile>``."""

    def __init__(self, spark: SparkSession, target: str, profile_name: str):
        self._journal = Journal(spark, f"{target.rstrip('/')}/settings/{profile_name}")

    def completed(self, profile: Profile) -> Profile:
        """Return the profile merged with the target's stored layouts and persistent options."""
        layouts = [
            Layout.from_dict(spec) for specs in self._all("layouts") for spec in specs
        ]
        return profile.extended(self._options(), layouts)

    def namings(self) -> list[TableNaming]:
        """Return the tables' catalog naming conventions, oldest first."""
        return list(
            dict.fromkeys(TableNaming(**values) for values in self._all("naming"))
        )

    def buckets(self) -> int | None:
        """Return the bucket count shared by all tables, or None if they are not bucketed."""
        return next(iter(self._all("buckets")), None)

    def remember_profile(self, profile: Profile) -> Profile:
        """Persist new settings unless they conflict with the target; return the merged profile."""
        while True:
            file_names, merged = self._journal.names(), self.completed(profile)
            stored = [spec for specs in self._all("layouts") for spec in specs]
            added = [
                spec
                for spec in map(Layout.to_dict, merged.layouts)
                if spec not in stored
            ]
            options = [
                option for option in PERSISTENT_OPTIONS if option in merged.options
            ]
            if not added and options == self._options():
                return merged
            self._journal.add_after(
                file_names, {"layouts": added, **dict.fromkeys(options, True)}
            )

    def remember_naming(self, naming: TableNaming) -> None:
        """Persist a naming convention so that later writes keep its catalog tables in sync."""
        if naming not in self.namings():
            self._journal.add({"naming": asdict(naming)})

    def remember_buckets(self, num_buckets: int) -> None:
        """Persist the bucket count, which cannot be changed once set."""
        if self.buckets() is None:
            self._journal.add({"buckets": num_buckets})
        if self.buckets() != num_buckets:
            raise RequestError(
                f"the tables have {self.buckets()} buckets, not {num_buckets}"
            )

    def _options(self) -> list[str]:
        return [option for option in PERSISTENT_OPTIONS if any(self._all(option))]

    def _all(self, key: str) -> list:
        return [record[key] for record in self._journal.read() if key in record]
