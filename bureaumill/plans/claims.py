"""Resolve conflicts between loads that overwrite the same month.

Each table rejects the second of two conflicting overwrites. However, a load writes many tables, and
two loads must not each commit a different subset. A replace-mode load therefore claims its tables
and months when it is created, which fences off earlier loads wherever they overlap.
"""

from collections.abc import Collection

from bureaumill.errors import ConflictError
from bureaumill.sources.journal import Journal
from bureaumill.sources.warehouse import Warehouse


class Claims:
    """Overwrite claims on one profile's tables, stored under ``<target>/claims/<profile>``."""

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.target}/claims/{warehouse.profile.name}"
        self._journal = Journal(warehouse.spark, path)

    def stake(
        self, run_id: str, tables: Collection[str], months: Collection[str]
    ) -> int:
        """Claim the given months of the tables and return the claim's sequence number."""
        return self._journal.add(
            {"run_id": run_id, "tables": [*tables], "months": [*months]}
        )

    def require_held(
        self, claim_number: int, table: str, months: Collection[str]
    ) -> None:
        """Raise ``ConflictError`` if a later claim covers any of these months of the table."""
        for claim in self._journal.read(self._journal.names()[claim_number + 1 :]):
            if table in claim["tables"] and (
                overlap := set(months) & set(claim["months"])
            ):
                raise ConflictError(
                    f"the later run {claim['run_id']} replaces {min(overlap)} of {table} too; "
                    "once that is complete, restart this one for whatever else it has left"
                )
