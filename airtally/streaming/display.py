"""Track the CO2 display's current text and log every message it receives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.operators.series import Series
from airtally.sources.scratch import staged
from airtally.sources.tables import Table
from airtally.streaming.devices import display_text, last_values


class Display:
    """Manages the `last_values` and `display_log` tables. Message IDs must increase monotonically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current = Table(spark, f"{folder}/last_values", ["topic"])
        self.log = Table(spark, f"{folder}/display_log")

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        """Upsert the latest message per topic and log the whole batch. Replaying a batch is idempotent."""
        messages = staged(
            messages.withColumn("display_text", display_text(col("payload")))
        )
        self.current.upsert(last_values(messages))
        self.log.append_once(messages, batch_number)

    def history(self) -> DataFrame:
        """Return logged messages with their delivery `position` and a `showing` flag for the current one."""
        logged = self.log.read()
        numbered = Series.of(logged, [], ["message_id"]).numbered(logged, "position")
        (displayed_id,) = self.current.read().agg(F.max("message_id")).first()
        showing = col("message_id").eqNullSafe(displayed_id).alias("showing")
        return numbered.select(
            "position", "received_at", "payload", "display_text", showing
        )
