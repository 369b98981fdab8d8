"""A continuously updated stock ledger from the adjustment stream, exact in whatever order files arrive.

Whether a removal is refused depends on everything before it, so a movement that arrives late can change
the outcome of later ones. The state therefore keeps each item's movements, in seq order and in blocks of limited length, together with
what became of them. New movements are put into their blocks; then the balance is carried
on from the first of them, and only until it meets a balance that was right already. Movements that came
out differently are reported again with a higher ``version``, and the highest version counts.

Blocks lie in RocksDB, on disk, and a limited number of movements is in memory at a time, so neither a hot
item nor a long history fills it. Most items move rarely, so many of them share one call of the state function. A redelivered ``seq`` is found in its block and counts once, across batches and restarts. Opening
balances come from a stream-static join with the inventory table. Balances never expire.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from wrenchwork.schemas import MOVEMENT_TYPES
from wrenchwork.sources.requests import BAD_PAYLOAD, NOT_FOUND, field, is_object, number, with_doc
from wrenchwork.session import output_dir
from wrenchwork.sources.tables import read_table, write_table
from wrenchwork.streaming.requests_ingest import CATCH_UP_FILES_PER_TRIGGER, read_request_stream, start_on_disk, stream_folder

# Ship the state functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCALE = 1000
#: Groups that the items are dealt into; the items of a group are worked on together.
ITEM_GROUPS = 1024
#: Movements of one item that are kept together at most.
BLOCK_MOVES = 1 << 12
#: Movements that a task holds in memory before it writes them to the state store.
HELD_MOVES = 1 << 18
#: Counts changes of the state's layout. A stream can only go on from a checkpoint of its own layout.
STATE_LAYOUT = 2
APPLIED, INSUFFICIENT, BAD_TYPE = "applied", "insufficient", "bad_type"
OUTCOMES = (APPLIED, INSUFFICIENT, BAD_TYPE, BAD_PAYLOAD, NOT_FOUND)
#: The outcome of a movement that has not been applied yet.
OPEN = -1

MOVES = np.dtype(
    [("seq", "<i8"), ("ts", "<i8"), ("action", "i1"), ("qty", "<i8"), ("outcome", "i1"), ("before", "<i8"), ("after", "<i8")]
)
#: ``action`` is a place in ``MOVEMENT_TYPES``, or beyond them a place in ``OUTCOMES`` for a movement refused on sight.
REFUSED = len(MOVEMENT_TYPES)

OUTPUT_SCHEMA = (
    "seq long, item_id string, ts timestamp_ntz, outcome string, before_milli long, after_milli long, version long, corrects boolean"
)


def merge_moves(known: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Both in seq order; a seq that is known already is not added again."""
    _, first = np.unique(new["seq"], return_index=True)
    new = new[first]
    both = np.concatenate([known, new[~np.isin(new["seq"], known["seq"])]])
    return both[np.argsort(both["seq"], kind="stable")]


def carry_balance(moves: np.ndarray, balance: int, again: bool) -> tuple[np.ndarray, bool]:
    """Applies movements in place, from the first open one on, or from the start if ``again``.

    ``balance`` is the one before the block. Returns the places that came out otherwise than before, and whether
    the last balance has changed.
    """
    is_open = moves["outcome"] == OPEN
    start = 0 if again else int(np.argmax(is_open))
    last_open = int(np.flatnonzero(is_open)[-1]) if is_open.any() else -1
    if start:
        balance = int(moves["after"][start - 1])
    add, remove = MOVEMENT_TYPES.index("add"), MOVEMENT_TYPES.index("remove")
    changed, rows = [], moves[start:]
    old = zip(*(rows[c].tolist() for c in ("action", "qty", "outcome", "before", "after")))
    for i, (action, qty, outcome, before, after) in enumerate(old, start):
        if i > last_open and before == balance and outcome != OPEN:
            return np.array(changed, dtype=np.int64), False
        now, result = balance, 0
        if action >= REFUSED:
            result = action - REFUSED
        elif action == add:
            now += qty
        elif action != remove:
            now = qty
        elif balance >= qty:
            now -= qty
        else:
            result = OUTCOMES.index(INSUFFICIENT)
        if (result, balance, now) != (outcome, before, after):
            changed.append(i)
            moves[i]["outcome"], moves[i]["before"], moves[i]["after"] = result, balance, now
        balance = now
    return np.array(changed, dtype=np.int64), True


class Item:
    """What a batch needs to know of an item: where its blocks start, and which of them have new movements."""

    def __init__(self, opening: int, version: int, starts: list[int]) -> None:
        self.opening, self.version, self.starts = opening, version, starts
        self.touched: set[int] = set()


class StockLedger(StatefulProcessor):
    """Movements and balances of a group of items."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.items = handle.getMapState("items", "item string", "opening long, version long, starts binary")
        self.blocks = handle.getMapState("blocks", "item string, start long", "moves binary")
        self.held: dict[tuple[str, int], np.ndarray] = {}
        self.n_held = 0

    def _block(self, item: str, start: int) -> np.ndarray:
        if (item, start) not in self.held:
            self._hold(item, start, np.frombuffer(self.blocks.getValue((item, start))[0], MOVES).copy())
        return self.held[item, start]

    def _hold(self, item: str, start: int, moves: np.ndarray) -> None:
        if self.n_held > HELD_MOVES:
            self._write()
        self.n_held += len(moves) - len(self.held.get((item, start), ()))
        self.held[item, start] = moves

    def _write(self) -> None:
        for block, moves in self.held.items():
            self.blocks.updateValue(block, (moves.tobytes(),))
        self.held, self.n_held = {}, 0

    def _find(self, item: str, opening: int, any_known: bool) -> Item:
        known = self.items.getValue((item,)) if any_known else None
        if known:
            return Item(known[0], known[1], np.frombuffer(known[2], np.int64).tolist())
        first = int(np.iinfo(np.int64).min)
        self._hold(item, first, np.zeros(0, MOVES))
        return Item(opening, 0, [first])

    def _receive(self, name: str, item: Item, new: np.ndarray) -> None:
        """Puts new movements into their blocks; a block that gets too long is divided."""
        place = np.searchsorted(item.starts, new["seq"], side="right") - 1
        for start, chosen in [(item.starts[i], place == i) for i in np.unique(place)]:
            known = self._block(name, start)
            moves = merge_moves(known, new[chosen])
            if len(moves) == len(known):
                continue  # only redelivered copies
            size = len(moves) if len(moves) <= BLOCK_MOVES else BLOCK_MOVES // 2
            for at in range(0, len(moves), size):
                part = moves[at : at + size].copy()
                begin = int(part["seq"][0]) if at else start
                self._hold(name, begin, part)
                if at:
                    item.starts.append(begin)
                if (part["outcome"] == OPEN).any():
                    item.touched.add(begin)
                else:
                    item.touched.discard(begin)
        item.starts.sort()

    def _carry(self, name: str, item: Item) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Movements that came out otherwise than before, and whether they had been reported already."""
        balance, again = item.opening, False
        for at in range(item.starts.index(min(item.touched)), len(item.starts)):
            start = item.starts[at]
            if not again and start not in item.touched:
                continue
            if not again and at:
                balance = int(self._block(name, item.starts[at - 1])["after"][-1])
            moves = self._block(name, start).copy()
            was_open = moves["outcome"] == OPEN
            changed, again = carry_balance(moves, balance, again)
            balance = int(moves["after"][-1])
            self._hold(name, start, moves)
            if len(changed):
                yield moves[changed], ~was_open[changed]

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        any_known = self.items.exists()
        items: dict[str, Item] = {}
        for pdf in rows:
            moves = np.zeros(len(pdf), MOVES)
            for column in ("seq", "ts", "action", "qty"):
                moves[column] = pdf[column].to_numpy()
            moves["outcome"] = OPEN
            opening = pdf["opening"].to_numpy()
            for name, places in pdf.groupby("item", sort=False).indices.items():
                if name not in items:
                    items[name] = self._find(name, int(opening[places[0]]), any_known)
                self._receive(name, items[name], moves[places])
        found, n_found = [], 0
        for name, item in items.items():
            for moves, corrects in self._carry(name, item) if item.touched else ():
                found.append((name, item.version, moves, corrects))
                n_found += len(moves)
                if n_found > BLOCK_MOVES:
                    yield self._report(found)
                    found, n_found = [], 0
            self.items.updateValue((name,), (item.opening, item.version + 1, np.array(item.starts, np.int64).tobytes()))
        self._write()
        if found:
            yield self._report(found)

    @staticmethod
    def _report(found: list[tuple[str, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        names, versions, parts, corrects = zip(*found, strict=True)
        moves, sizes = np.concatenate(parts), [len(p) for p in parts]
        return pd.DataFrame(
            {
                "seq": moves["seq"],
                "item_id": np.repeat(np.array(names, dtype=object), sizes),
                "ts": moves["ts"].astype("datetime64[us]"),
                "outcome": np.array(OUTCOMES, dtype=object)[moves["outcome"]],
                "before_milli": moves["before"],
                "after_milli": moves["after"],
                "version": np.repeat(versions, sizes),
                "corrects": np.concatenate(corrects),
            }
        )


def ledger_stream(stream: DataFrame, inventory: DataFrame) -> DataFrame:
    """Outcome and balance before and after each ``adjust_stock`` request (null for unknown items), and corrections.

    Of several rows of a ``seq`` the one with the highest ``version`` counts; ``corrects`` marks all but the first.
    """
    moves = with_doc(stream.filter(F.col("kind") == "adjust_stock")).select(
        "seq",
        "ts",
        F.col("target_id").alias("item_id"),
        (~is_object("payload")).alias("bad"),
        field("type").alias("mtype"),
        number("qty", 18, 3).alias("qty"),
    )
    # a repeated item id (invalid data) opens with its latest-created row, the same on every retry
    opening = inventory.groupBy(F.col("id").alias("item_id")).agg(F.max_by("qty", F.struct("created_at", "qty")).alias("opening"))
    milli = lambda name: F.coalesce((F.col(name) * F.lit(_SCALE)).cast("long"), F.lit(0))
    refused = lambda outcome: F.lit(REFUSED + OUTCOMES.index(outcome))
    action = F.when(F.col("opening").isNull(), refused(NOT_FOUND)).when(F.col("bad") | F.col("qty").isNull(), refused(BAD_PAYLOAD))
    for place, name in enumerate(MOVEMENT_TYPES):
        action = action.when(F.col("mtype") == name, F.lit(place))
    checked = moves.join(opening, "item_id", "left").select(
        F.pmod(F.xxhash64(F.coalesce("item_id", F.lit(""))), F.lit(ITEM_GROUPS)).alias("key"),
        F.coalesce("item_id", F.lit("")).alias("item"),
        "seq",
        F.unix_micros(F.col("ts").cast("timestamp")).alias("ts"),
        action.otherwise(refused(BAD_TYPE)).alias("action"),
        milli("qty").alias("qty"),
        milli("opening").alias("opening"),
    )
    folded = checked.groupBy("key").transformWithStateInPandas(StockLedger(), OUTPUT_SCHEMA, "Append", "None")
    known = F.col("outcome") != NOT_FOUND
    quantity = lambda name: F.when(known, (F.col(name).cast("decimal(20,0)") / F.lit(_SCALE)).cast("decimal(18,3)"))
    return folded.select(
        "seq", F.nullif("item_id", F.lit("")).alias("item_id"), "ts", "outcome",
        quantity("before_milli").alias("qty_before"), quantity("after_milli").alias("qty_after"), "version", "corrects",
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row that counts for each ``seq``."""
    kept = [c for c in rows.columns if c != "seq"]
    return rows.groupBy("seq").agg(F.max_by(F.struct(*kept), "version").alias("row")).select("seq", "row.*")


def start_stream(rows: DataFrame, path: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Writes a stream's rows to Parquet files, each micro-batch exactly once."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return start_on_disk(rows.sparkSession, writer, available_now)


def start_stock_ledger(
    spark: SparkSession,
    source: str,
    inventory: DataFrame,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Starts the ledger: every movement's outcome and balance, and corrections, into ``out_dir/movements``."""
    rows = ledger_stream(read_request_stream(spark, source, max_files_per_trigger), inventory)
    return start_stream(rows, f"{out_dir}/movements", checkpoint_dir or f"{out_dir}/_checkpoint", available_now)


def ledger_movements(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every movement that has arrived so far."""
    return latest_versions(spark.read.parquet(f"{out_dir}/movements")).select("seq", "item_id", "outcome", "qty_after")


def current_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """The balance of every item that has moved, from the movements committed so far."""
    return (
        ledger_movements(spark, out_dir)
        .filter(F.col("qty_after").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by("qty_after", "seq").alias("qty"), F.max("seq").alias("last_seq"))
    )


def run_stream_stock_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the ledger over the request log until it has caught up, writes the current balance
    per item into a new run folder, and returns every movement's outcome."""
    source = f"{tables_dir.rstrip('/')}/requests*.parquet"
    out = stream_folder(spark, f"stock_ledger_{STATE_LAYOUT}", source)
    query = start_stock_ledger(
        spark, source, read_table(spark, tables_dir, "inventory"), out, max_files_per_trigger=CATCH_UP_FILES_PER_TRIGGER
    )
    query.awaitTermination()
    write_table(current_balances(spark, out), output_dir(spark, "stock_balances"), "balances")
    return ledger_movements(spark, out)
