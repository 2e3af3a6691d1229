"""Input status codes and the exceptions raised for rejected or interrupted loads."""

from __future__ import annotations

from collections.abc import Sequence

FITS = "fits"
NEEDS_WIDENING = "needs_widening"
LOADABLE_STATUSES = (FITS, NEEDS_WIDENING)

LOADED = "loaded"
NOT_FOUND = "not_found"
UNREADABLE = "unreadable"
MISSING_COLUMNS = "missing_columns"
UNEXPECTED_COLUMNS = "unexpected_columns"
TYPE_MISMATCH = "type_mismatch"
DAMAGED = "damaged"
CHANGING = "changing"
SKIPPED = "skipped"
FAILED = "failed"
COMMITTED = "committed"


class LoadInterrupted(Exception):
    """A load of ``rows`` rows was committed, but not all of its files could be moved into place.

    The next load or ``Table.read`` completes it. Only retry with the same ``load_id``.
    """

    def __init__(self, load_id: str, rows: int):
        super().__init__(load_id, rows)
        self.load_id = load_id
        self.rows = rows

    def __str__(self) -> str:
        return (
            f"load {self.load_id} is committed but not yet in place: {self.__cause__}"
        )


class LoadRefused(Exception):
    """An input was rejected; none of its rows were written to the table."""

    status = FAILED
    problem = "cannot be loaded"

    def __init__(
        self, source: str, columns: Sequence[str] = (), reason: str | None = None
    ):
        super().__init__(source, tuple(columns), reason)
        self.source = source
        self.columns = tuple(columns)
        self.reason = reason

    def __str__(self) -> str:
        detail = ", ".join(self.columns) or self.reason
        return f"{self.source} {self.problem}" + (f": {detail}" if detail else "")


class InputNotFound(LoadRefused):
    status = NOT_FOUND
    problem = "matches no file"


class UnreadableInput(LoadRefused):
    status = UNREADABLE
    problem = "is not readable as Parquet"


class MissingColumns(LoadRefused):
    status = MISSING_COLUMNS
    problem = "lacks columns (case counts)"


class UnexpectedColumns(LoadRefused):
    status = UNEXPECTED_COLUMNS
    problem = "has columns that the table lacks"


class TypeMismatch(LoadRefused):
    status = TYPE_MISMATCH
    problem = "has columns whose types do not fit"


ERRORS_BY_STATUS = {
    error_cls.status: error_cls
    for error_cls in (
        InputNotFound,
        UnreadableInput,
        MissingColumns,
        UnexpectedColumns,
        TypeMismatch,
    )
}
