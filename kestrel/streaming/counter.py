"""A stored running total updated exactly once per micro-batch.

The store is any DB-API database holding a counter table ``(id, num)`` and a
ledger of applied batches with primary key ``(stream_id, batch_id)``. Each
batch's increment and its ledger row are written in one transaction, so a
replayed batch is recognised and skipped, and a failed write leaves neither.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from typing import Any

Connect = Callable[[], Any]


class MissingCounterRow(RuntimeError):
    """The counter row to update does not exist."""


class ReusedStreamId(RuntimeError):
    """The stream id has batches of another checkpoint, whose ids would hide new ones."""


class CounterStore:
    """Counter table and batch ledger behind a DB-API connection factory.

    ``placeholder`` is the driver's parameter marker (``?`` for sqlite3,
    ``%s`` for most MySQL and PostgreSQL drivers).
    """

    def __init__(self, connect: Connect, counter_table: str = "counter",
                 ledger_table: str = "counter_batches", placeholder: str = "?"):
        self.connect = connect
        self.counter_table = counter_table
        self.ledger_table = ledger_table
        self.p = placeholder

    def create(self, rows: list[tuple[int, int]]) -> None:
        """Create both tables and load the counter rows ``(id, num)``."""
        with closing(self.connect()) as conn:
            cur = conn.cursor()
            cur.execute(f"CREATE TABLE {self.counter_table} (id BIGINT PRIMARY KEY, num BIGINT NOT NULL)")
            cur.execute(f"CREATE TABLE {self.ledger_table} (stream_id VARCHAR(200) NOT NULL, "
                        "batch_id BIGINT NOT NULL, delta BIGINT NOT NULL, checkpoint_id VARCHAR(64), PRIMARY KEY (stream_id, batch_id))")
            cur.executemany(f"INSERT INTO {self.counter_table} (id, num) VALUES ({self.p}, {self.p})", rows)
            conn.commit()

    def apply(self, stream_id: str, batch_id: int, delta: int, counter_id: int,
              checkpoint_id: str | None = None) -> bool:
        """Add ``delta`` to the counter row once for ``(stream_id, batch_id)``.

        Returns False when the batch was applied before. Raises
        ``ReusedStreamId`` when the stream's batches came from another
        checkpoint: batch ids begin anew there, so they no longer tell which
        input was counted. Raises ``MissingCounterRow`` when the row is absent; any database error
        propagates after a rollback.
        """
        p = self.p
        with closing(self.connect()) as conn:
            try:
                cur = conn.cursor()
                if checkpoint_id is not None:
                    cur.execute(f"SELECT 1 FROM {self.ledger_table} WHERE stream_id = {p} AND checkpoint_id <> {p}",
                                (stream_id, checkpoint_id))
                    if cur.fetchone() is not None:
                        raise ReusedStreamId(f"stream {stream_id} was counted with another checkpoint; "
                                             "restore that one or give the stream a new id")
                cur.execute(f"SELECT 1 FROM {self.ledger_table} WHERE stream_id = {p} AND batch_id = {p}",
                            (stream_id, batch_id))
                if cur.fetchone() is not None:
                    conn.rollback()
                    return False
                # Existence is checked by a read: some drivers count an update that
                # leaves the value unchanged (a batch summing to 0) as no affected row.
                cur.execute(f"SELECT 1 FROM {self.counter_table} WHERE id = {p}", (counter_id,))
                if cur.fetchone() is None:
                    raise MissingCounterRow(f"counter row {counter_id} not found")
                cur.execute(f"UPDATE {self.counter_table} SET num = num + {p} WHERE id = {p}",
                            (delta, counter_id))
                cur.execute(f"INSERT INTO {self.ledger_table} (stream_id, batch_id, delta, checkpoint_id) "
                            f"VALUES ({p}, {p}, {p}, {p})", (stream_id, batch_id, delta, checkpoint_id))
                conn.commit()
                return True
            except BaseException:
                conn.rollback()
                raise

    def rows(self) -> list[tuple[int, int]]:
        """The counter table ``(id, num)`` in id order."""
        with closing(self.connect()) as conn:
            cur = conn.cursor()
            cur.execute(f"SELECT id, num FROM {self.counter_table} ORDER BY id")
            return [(int(a), int(b)) for a, b in cur.fetchall()]

    def applied_batches(self, stream_id: str) -> list[int]:
        """Batch ids already applied for ``stream_id``, ascending."""
        with closing(self.connect()) as conn:
            cur = conn.cursor()
            cur.execute(f"SELECT batch_id FROM {self.ledger_table} WHERE stream_id = {self.p} ORDER BY batch_id",
                        (stream_id,))
            return [int(r[0]) for r in cur.fetchall()]
