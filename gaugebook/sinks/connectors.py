"""Results table in a warehouse or database with a Spark data source but no Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.layout import DEFAULT_LAYOUT
from gaugebook.schema import SPECIMEN_RESULTS_SCHEMA


class ConnectorTable:
    """A table identified by `options` in any Spark data `source` that supports reads and appends.

    Appends need not be atomic: a retried batch reads back the rows with its `processed_at` and
    appends only the missing ones. This requires the store to round-trip every value exactly.
    """

    layout = DEFAULT_LAYOUT

    def __init__(
        self, spark: SparkSession, source: str, options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._source = source
        self._options = dict(options)

    def create(self) -> None:
        """Create the table if it does not exist by appending an empty DataFrame."""
        self.append(self._spark.createDataFrame([], SPECIMEN_RESULTS_SCHEMA))

    def read(self) -> DataFrame:
        """Return the rows cast to the results schema, dropping any columns added by the store.

        A missing table raises, because connectors report it the same way as an outage. Treating an
        outage as an empty table would duplicate the rows of a retried batch.
        """
        stored_df = (
            self._spark.read.format(self._source).options(**self._options).load()
        )
        return stored_df.select(
            [F.col(f.name).cast(f.dataType) for f in SPECIMEN_RESULTS_SCHEMA]
        )

    def append(self, rows: DataFrame) -> None:
        rows.write.format(self._source).options(**self._options).mode("append").save()
