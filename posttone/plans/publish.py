"""Publishing posts to the post topic, with counts from Spark itself.

Messages are unkeyed.  The counts reported are those of the finished write
(observed during it, no extra pass): sent is what the sink accepted, and a
failed write raises instead of reporting partial success.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from posttone.operators.encode import wire_json
from posttone.sources.messages import publish_folder, publish_kafka


@dataclass
class PublishReport:
    sent: int
    failed: int
    seconds: float

    @property
    def rate(self) -> float:
        return self.sent / self.seconds if self.seconds > 0 else 0.0


def labelled_messages(labelled: DataFrame) -> DataFrame:
    """Labelled posts as unkeyed wire messages ``(id, key, value)``.

    The hand label is not sent; ``id`` is kept beside the message so a
    caller can tell messages apart.
    """
    wire = labelled.select(
        F.col("post_id").alias("id"),
        "text",
        "user",
        "timestamp",
        "like_count",
        "retweet_count",
    )
    return wire.select(
        "id", F.lit(None).cast("string").alias("key"), wire_json().alias("value")
    )


def publish(
    messages: DataFrame,
    folder: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
) -> PublishReport:
    """Publish ``(key, value)`` messages to Kafka, or offline to a folder."""
    seen = Observation()
    observed = messages.observe(seen, F.count(F.lit(1)).alias("sent"))
    start = time.monotonic()
    if servers and topic:
        publish_kafka(observed, servers, topic)
    elif folder:
        publish_folder(observed, folder)
    else:
        raise ValueError("give a folder, or Kafka servers and a topic")
    seconds = time.monotonic() - start
    sent = int(seen.get.get("sent", 0) or 0)
    return PublishReport(sent=sent, failed=0, seconds=seconds)
