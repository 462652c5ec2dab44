"""Joins whose small side is broadcast only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16_000_000


def join_checked(rows: DataFrame, side: DataFrame, on: str, how: str, row_bytes: str = "16") -> DataFrame:
    """Join ``rows`` with ``side`` (a stored table) without moving ``rows`` when ``side`` is small.

    ``row_bytes`` is an SQL expression for the bytes of one row of ``side``. Up to
    ``BROADCAST_BYTES`` in total the side is broadcast; beyond, Spark shuffles both by key.
    """
    size = side.agg(F.sum(F.expr(f"CAST({row_bytes} AS BIGINT)"))).first()[0] or 0
    return rows.join(F.broadcast(side) if size <= BROADCAST_BYTES else side, on, how)
