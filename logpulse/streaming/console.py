"""Printing a streaming query's result on every trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logpulse.streaming.words import _trigger


def stream_to_console(
    stream: DataFrame,
    mode: str = "append",
    rows: int = 20,
    truncate: bool = True,
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print each trigger's result (at most ``rows`` rows) to the driver's console."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", str(rows))
        .option("truncate", str(truncate).lower())
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
