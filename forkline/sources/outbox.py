"""An outbox that persists messages until a broker accepts them, so jobs do not depend on broker availability."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from forkline.sources.batch_tables import AppendTable
from forkline.sources.brokers import Broker

log = logging.getLogger(__name__)


class Outbox:
    """Stores each run's new messages as a batch in `queued`, and tracks published batches in `sent`.

    A batch is resent only if an earlier attempt was interrupted before it was recorded as sent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.queued, self.sent = (
            AppendTable(spark, f"{folder}/{name}") for name in ("queued", "sent")
        )

    def post(self, messages: DataFrame, broker: Broker | None) -> int:
        """Enqueue messages with a new `outbox_id`, send all pending batches, and return the unsent message count.

        Sending is disabled if no broker is given.
        """
        last_batch_id = next(self.queued.batch_ids(), -1)
        new_messages = (
            messages.join(self.queued.read(), "outbox_id", "left_anti")
            if last_batch_id >= 0
            else messages
        )
        self.queued.write(new_messages, last_batch_id + 1)
        for batch_id in self._waiting() if broker else ():
            batch = self.queued.read_batches([batch_id])
            try:
                broker.send(batch)
            except (OSError, Py4JJavaError, PySparkException) as exc:
                log.warning(
                    "The broker did not take the events: %s",
                    str(exc).partition("\n\tat ")[0],
                )
                break
            self.sent.write(batch.select("outbox_id"), batch_id)
        unsent_count = self.unsent().count() if self._waiting() else 0
        log.log(
            logging.WARNING if unsent_count else logging.INFO,
            "%d events are kept as unsent.",
            unsent_count,
        )
        return unsent_count

    def unsent(self) -> DataFrame:
        pending_ids = self._waiting()
        return (
            self.queued.read_batches(pending_ids).drop("batch_id")
            if pending_ids
            else self.queued.read().limit(0)
        )

    def _waiting(self) -> list[int]:
        return sorted(set(self.queued.batch_ids()) - set(self.sent.batch_ids()))
