"""Exceptions that callers can handle. None of them leaves a layer partially updated."""


class WarehouseError(Exception):
    """Base class for the errors that the library raises explicitly."""


class RefreshFailed(WarehouseError):
    """The raw data could not be cleaned. Silver is left unchanged."""


class DataQualityError(WarehouseError):
    """A required data quality check found violations."""


class ReconciliationError(WarehouseError):
    """The outputs of a load do not reconcile with its input, so neither output was published."""


class ConcurrentWriteError(WarehouseError):
    """Another writer committed to the layer first; no part of this change is visible."""


class TableNotFoundError(WarehouseError):
    """The table does not exist in the layer, e.g. because an upstream step has not run yet."""


class SnapshotMismatchError(WarehouseError):
    """Tables that must share a source snapshot were derived from different ones."""


class IncompleteErasureError(WarehouseError):
    """Customers were erased from all tables, but remain in directories from earlier runs."""


class SimulatedFailureError(Exception):
    """An injected failure that aborts a run in jobs that test recovery."""
