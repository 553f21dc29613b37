"""Stateful per-key processors for ``keyed_process`` and the streaming jobs.

``keyed_process`` hands each processor a key's rows in arrival order, in one or
more frames; the processor keeps only a few numbers per key in Spark's state
store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

_COUNT_AVERAGE_STATE = T.StructType([
    T.StructField("filled", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("group_index", T.LongType()),
])


class InArrivalOrder(StatefulProcessor):
    """Sorts all of a key's rows in a micro-batch before another processor sees them.

    Spark delivers them in pieces and in no order.  A micro-batch's rows of one
    key must fit in a task's memory, which the trigger's size limit bounds.
    """

    def __init__(self, inner: StatefulProcessor, order: list[str]):
        self.inner, self.order = inner, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.inner.init(handle)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable", ignore_index=True)
        yield from self.inner.handleInputRows(key, iter([batch]), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.inner.handleExpiredTimer(key, timerValues, expiredTimerInfo)

    def close(self) -> None:
        self.inner.close()


class WindowRows(StatefulProcessor):
    """Keeps a window's rows until the watermark passes its end, then calls a function once with all of them.

    The last two parts of the group's key are the window's bounds; ``end_ms`` holds its end in each row.
    """

    def __init__(self, fn: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]], rows: T.StructType,
                 names: list[str], order: str | None, end_ms: str):
        self.fn, self.schema, self.names, self.order, self.end_ms = fn, rows, names, order, end_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        is_open = self.rows.exists()
        for batch in rows:
            if not is_open:
                self.handle.registerTimer(int(batch[self.end_ms].iloc[0]))
                is_open = True
            # Spark hands over whole numbers with nulls among them as floats.
            whole = {f.name: "Int64" for f in self.schema if isinstance(f.dataType, T.IntegralType)}
            own = batch[self.schema.fieldNames()].astype(whole).astype(object)
            self.rows.appendList(list(own.where(own.notna(), None).itertuples(index=False, name=None)))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = pd.DataFrame(list(self.rows.get()), columns=self.schema.fieldNames())
        self.rows.clear()
        if self.order:
            rows = rows.sort_values(self.order, kind="stable", ignore_index=True)
        bounds = [pd.Timestamp(bound).to_pydatetime() for bound in key[-2:]]
        found = list(self.fn((*key[:-2], *bounds), {c: rows[c].to_numpy() for c in rows.columns}))
        if found:
            yield pd.DataFrame.from_records(found, columns=self.names)

    def close(self) -> None:
        pass


def _truncated_div(total: np.ndarray, n: int) -> np.ndarray:
    return np.sign(total) * (np.abs(total) // n)


class CountAverageProcessor(StatefulProcessor):
    """Per key, the truncated average of each ``n`` consecutive values; partial groups wait.

    State per key: how many values of the open group were seen, their sum,
    and the index of the open group.
    """

    def __init__(self, n: int = 2, value: str = "value", seq: str = "seq", key: str = "key"):
        self.n, self.value, self.seq, self.key = n, value, seq, key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("open_group", _COUNT_AVERAGE_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        filled, total, group = self.state.get() if self.state.exists() else (0, 0, 0)
        for chunk in rows:
            vals = chunk[self.value].to_numpy(dtype=np.int64)
            seqs = chunk[self.seq].to_numpy(dtype=np.int64)
            pos = filled + np.arange(len(vals))
            grp = pos // self.n
            sums = pd.Series(vals).groupby(grp).sum()
            sums.loc[0] = sums.get(0, 0) + total
            done = (pos % self.n) == self.n - 1
            if done.any():
                g = grp[done]
                yield pd.DataFrame({
                    self.key: [key[0]] * len(g),
                    "group_index": (group + g).astype(np.int64),
                    "last_seq": seqs[done],
                    "avg": _truncated_div(sums.loc[g].to_numpy(dtype=np.int64), self.n),
                })
            last = int(grp[-1]) if len(grp) else 0
            complete_last = bool(done[-1]) if len(done) else False
            group += last + (1 if complete_last else 0)
            filled = 0 if complete_last else int((pos[-1] % self.n) + 1) if len(pos) else filled
            total = 0 if complete_last else int(sums.loc[last]) if len(pos) else total
        self.state.update((filled, total, group))

    def close(self) -> None:
        pass


class SurgeFollowUpProcessor(StatefulProcessor):
    """Reports how high a key's level went in the time after each surge, a reading at ``surge`` or above.

    Rows carry ``seq``, ``at_us`` (in whole milliseconds), ``level`` and ``watermark_us``, the watermark when
    they arrived.  Each surge is watched on its own and reported once, when the watermark reaches the end of
    its time.  Counted are the readings that arrived after it and before that, and are later by ``within_s``
    or less.  Only surges that outlast their micro-batch are kept in the state, each with a timer for its time.
    """

    OUTPUT = "sensor_id string, seq long, at_us long, level long, readings long, peak long"

    def __init__(self, surge: int, within_s: int):
        self.surge, self.within_us = surge, within_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Surges by their time, so that a timer finds its own at once.
        self.watched = handle.getMapState(
            "watched", "at_us long", "seq array<long>, level array<long>, readings array<long>, peak array<long>")

    def _follow(self, at_us: int, surge: tuple, at: np.ndarray, level: np.ndarray) -> tuple:
        """A watched surge after more readings have arrived."""
        seq, own, readings, peak = surge
        later = level[(at > at_us) & (at <= at_us + self.within_us)]
        if not len(later):
            return surge
        highest = int(later.max())
        return seq, own, readings + len(later), highest if peak is None else max(peak, highest)

    def _report(self, sensor, surges: list[tuple]) -> pd.DataFrame:
        at_us, seq, level, readings, peak = zip(*surges)
        return pd.DataFrame({"sensor_id": sensor, "seq": seq, "at_us": at_us, "level": level, "readings": readings,
                             "peak": pd.array(peak, "Int64")})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = {waiting[0]: list(zip(*surges)) for waiting, surges in self.watched.iterator()}
        watched = {at_us: list(surges) for at_us, surges in before.items()}
        reached = np.iinfo(np.int64).min
        for batch in rows:
            seq, at, level, watermark = (batch[c].to_numpy(np.int64) for c in ("seq", "at_us", "level", "watermark_us"))
            watermark = np.maximum(np.maximum.accumulate(watermark), reached)
            reached = watermark[-1]
            for at_us, surges in watched.items():
                over = np.searchsorted(watermark, at_us + self.within_us)
                watched[at_us] = [self._follow(at_us, surge, at[:over], level[:over]) for surge in surges]
            ended = []
            found = np.flatnonzero(level >= self.surge)
            ends = np.searchsorted(watermark, at[found] + self.within_us)
            for i, over in zip(found.tolist(), ends.tolist(), strict=True):
                at_us, own = int(at[i]), (int(seq[i]), int(level[i]), 0, None)
                surge = self._follow(at_us, own, at[i + 1:over], level[i + 1:over])
                if over < len(at):
                    ended.append((at_us, *surge))
                else:
                    watched.setdefault(at_us, []).append(surge)
            if ended:
                yield self._report(key[0], ended)
        for at_us, surges in watched.items():
            if surges != before.get(at_us):
                self.watched.updateValue((at_us,), tuple(map(list, zip(*surges))))
            if at_us not in before:
                self.handle.registerTimer((at_us + self.within_us) // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at_us = expiredTimerInfo.getExpiryTimeInMs() * 1000 - self.within_us
        surges = self.watched.getValue((at_us,))
        self.watched.removeKey((at_us,))
        yield self._report(key[0], [(at_us, *surge) for surge in zip(*surges)])

    def close(self) -> None:
        pass


class SmallTransactionProcessor(StatefulProcessor):
    """Pairs each small transaction with the account's next one.

    Rows carry ``seq``, ``amount``, ``at_us`` and ``timer_ms``.  Only an
    account's last row waits in the state, and only if it is small.  Its timer
    removes it when the watermark passes ``timer_ms``, whether or not the
    account has another transaction.  Subclasses say what a pair and an expired
    row give.
    """

    FIELDS = ["seq", "amount", "at_us", "timer_ms"]
    STATE = "seq long, amount double, at_us long, timer_ms long"

    def __init__(self, small: float = 1.0, large: float = 500.0, within_s: int = 60):
        self.small, self.large, self.within_us = small, large, within_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", self.STATE)

    def _take(self) -> pd.DataFrame | None:
        if not self.waiting.exists():
            return None
        row = pd.DataFrame([tuple(self.waiting.get())], columns=self.FIELDS)
        self.waiting.clear()
        return row

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = self._take()
        if last is not None:
            self.handle.deleteTimer(int(last["timer_ms"].iloc[0]))
        for batch in rows:
            batch = batch[self.FIELDS]
            if last is not None:
                batch = pd.concat([last, batch], ignore_index=True)
            i = np.flatnonzero(batch["amount"].to_numpy(float)[:-1] < self.small)
            if len(i):
                yield self.paired(key[0], batch.iloc[i].reset_index(drop=True),
                                  batch.iloc[i + 1].reset_index(drop=True))
            last = batch.iloc[-1:]
        seq, amount, at_us, timer_ms = last.iloc[0]
        if amount < self.small:
            self.waiting.update((int(seq), float(amount), int(at_us), int(timer_ms)))
            self.handle.registerTimer(int(timer_ms))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        row = self._take()
        if row is not None:
            yield self.expired(key[0], row)

    def paired(self, account, first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def expired(self, account, row: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


class SmallThenLargeProcessor(SmallTransactionProcessor):
    """An alert for each small transaction directly followed, soon enough, by a large one."""

    OUTPUT = "account_id long, small_seq long, small_us long, large_seq long, large_us long, large_amount double"

    def _frame(self, account, first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"account_id": account, "small_seq": first["seq"], "small_us": first["at_us"],
                             "large_seq": then["seq"], "large_us": then["at_us"], "large_amount": then["amount"]})

    def paired(self, account, first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
        hit = (then["amount"] > self.large) & (then["at_us"] - first["at_us"] < self.within_us)
        return self._frame(account, first[hit], then[hit])

    def expired(self, account, row: pd.DataFrame) -> pd.DataFrame:
        return self._frame(account, row[:0], row[:0])


class SmallOutcomeProcessor(SmallTransactionProcessor):
    """How each small transaction ended: ``alerted``, ``cleared`` or ``expired``."""

    OUTPUT = "seq long, account_id long, outcome string, next_seq long, ended_us long"

    def paired(self, account, first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
        soon = then["at_us"] - first["at_us"] < self.within_us
        ended = np.where(then["amount"] > self.large, "alerted", "cleared")
        return pd.DataFrame({"seq": first["seq"], "account_id": account, "outcome": np.where(soon, ended, "expired"),
                             "next_seq": then["seq"].astype("Int64").where(soon),
                             "ended_us": then["at_us"].where(soon, first["at_us"] + self.within_us)})

    def expired(self, account, row: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": row["seq"], "account_id": account, "outcome": "expired",
                             "next_seq": pd.array([None], "Int64"), "ended_us": row["at_us"] + self.within_us})
