"""Track the inputs a maintenance job has already applied to its table, so that reruns are idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from strikeline.sources.parquet import read_table
from strikeline.workspace import materialize


def log_path(table_path: str, name: str) -> str:
    """Return the path of a log inside the table directory, hidden from readers of the table."""
    return f"{table_path}/_log/{name}"


@dataclass(frozen=True)
class ProcessedInputLog:
    """Log of the inputs applied to the table at ``table_path``, identified by the ``keys`` columns.

    A job records its inputs only after writing the table. A crash in between causes reprocessing but no data loss.
    """

    table_path: str
    keys: tuple[str, ...]

    def pending(self, inputs: DataFrame) -> DataFrame:
        """Return the inputs not yet recorded as processed."""
        applied = read_table(
            inputs.sparkSession, self._path, inputs.select(*self.keys).schema
        )
        return materialize(inputs.join(applied, list(self.keys), "anti"))

    def record(self, inputs: DataFrame) -> None:
        """Mark the inputs as processed by appending their keys to the log."""
        if not inputs.isEmpty():
            inputs.select(*self.keys).write.mode("append").parquet(self._path)

    @property
    def _path(self) -> str:
        return log_path(self.table_path, "applied")
