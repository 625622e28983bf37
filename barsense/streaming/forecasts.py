"""Streaming forecast table: refreshes each affected symbol's forecast as bars arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsense.operators.forecast import moving_average_forecast, newest_rows, signal_board
from barsense.sources.growing import read_writes, writes
from barsense.sources.landed import best_repeats, clean_bars
from barsense.sources.schemas import RAW_BARS
from barsense.streaming.log import run_available, write_batch

BOARD_COLUMNS = ["symbol", "last_day", "current_price", "predicted_price", "price_change", "price_change_pct", "signal",
                 "confidence_score", "prediction_date", "confidence"]


def forecast_stream(spark: SparkSession, source_dir: str, state_dir: str, history: int = 260,
                    files_per_batch: int = 1) -> DataFrame:
    """Keeps one moving-average forecast row per symbol current over landed bar files; returns the current table.

    The state is each symbol's newest ``history`` clean bars, whatever the
    number of bars that have arrived.  A batch merges its bars into those of
    the batch before (repeats collapse as in the batch load), forecasts the
    symbols that it touched and keeps the other forecasts.  The newest write
    of either table is all that a later batch reads.
    """
    recent_bars = os.path.join(state_dir, "recent_bars")
    forecasts = os.path.join(state_dir, "forecasts")
    stream = spark.readStream.schema(RAW_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        arrived = clean_bars(batch)
        bars = arrived
        if batch_id > 0:
            bars = best_repeats(read_writes(ss, recent_bars, [batch_id - 1]).drop("write").unionByName(arrived))
        write_batch(newest_rows(bars, history).drop("rn"), recent_bars, batch_id)
        touched = arrived.select("symbol").distinct()
        recent = read_writes(ss, recent_bars, [batch_id]).drop("write").join(touched, "symbol", "left_semi")
        board = signal_board(moving_average_forecast(recent)).select(*BOARD_COLUMNS)
        if batch_id > 0:
            board = board.unionByName(read_writes(ss, forecasts, [batch_id - 1]).drop("write").join(touched, "symbol", "left_anti"))
        write_batch(board, forecasts, batch_id)

    run_available(stream, handle, os.path.join(state_dir, "checkpoint"), "forecasts")
    return read_writes(spark, forecasts, writes(spark, forecasts)[-1:]).drop("write")
