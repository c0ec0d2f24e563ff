"""Exceptions that abort a job before it writes invalid data."""


class ValidationError(Exception):
    """Data failed a check that the job depends on."""


class SchemaMismatch(ValidationError):
    """The input columns do not match the expected schema."""

    def __init__(self, missing: list[str], extra: list[str]):
        super().__init__(f"missing columns: {missing}; unexpected columns: {extra}")
        self.missing = missing
        self.extra = extra


class EmptyLandingFile(ValidationError):
    """A landing file selected for loading has no readable rows."""


class RowCountMismatch(ValidationError):
    """Input and output row counts differ in a job that must preserve every row."""


class MissingCalendar(ValidationError):
    """The calendar dimension has not been built, so the fact load would drop every row."""


class StarIntegrityError(ValidationError):
    """A star schema table is missing, or its keys do not match one to one."""


class IncompleteRebuild(ValidationError):
    """A table was read during a multi-table rebuild, or after an interrupted one."""
