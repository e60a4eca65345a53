"""Per-call state and timers for the closing reminders job. Timestamps are epoch microseconds unless suffixed `_ms`."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = """
    calls ARRAY<STRUCT<
        url: STRING, link: STRING, clock: BIGINT, held: ARRAY<BIGINT>, waiting: ARRAY<ARRAY<BIGINT>>,
        timer_ms: BIGINT>>"""
REMINDER_SCHEMA = (
    "url STRING, link STRING, due_day INT, moment BIGINT, capture_id BIGINT"
)

_MILLISECOND, _DAY = 1000, 86_400_000_000


class Observation(NamedTuple):
    """A post as seen in one capture. Sorts by arrival time, with ties broken by capture order."""

    stored: int
    fetched: int
    capture_id: int
    card_pos: int
    due_day: int

    @property
    def expiry(self) -> int:
        return (self.due_day + 1) * _DAY

    def reminder_time(self, lead_days: int) -> int:
        return max(self.stored, (self.due_day - lead_days) * _DAY)


class Call(NamedTuple):
    """Per-call state: the event time processed so far, the current observation, buffered ones and the next timeout."""

    clock: int = 0
    held: list[int] | None = None
    waiting: Sequence[list[int]] = ()
    timer_ms: int = 0


def update_bucket_state(
    batches: Iterable[pd.DataFrame], state: GroupState, lead_days: int
) -> Iterator[pd.DataFrame]:
    """Update the calls in a bucket that have new rows or an expired timer, and yield their reminders.

    The bucket's timeout is its earliest call timer. Its state is removed when no calls remain.
    """
    calls = {
        (url, link): Call(*call)
        for url, link, *call in (state.get[0] if state.exists else ())
    }
    rows_by_key = defaultdict(list)
    for batch in batches:
        for row in zip(
            *(batch[name].tolist() for name in ("url", "link", *Observation._fields))
        ):
            rows_by_key[row[:2]].append(row[2:])

    watermark_ms = state.getCurrentWatermarkMs()
    reminders = []
    for key in rows_by_key.keys() | {
        key for key, call in calls.items() if call.timer_ms < watermark_ms
    }:
        call, due_reminders = advance_call_state(
            calls.pop(key, Call()), rows_by_key.pop(key, ()), watermark_ms, lead_days
        )
        reminders += (key + reminder for reminder in due_reminders)
        if call:
            calls[key] = call

    if calls:
        state.update(([(*key, *call) for key, call in calls.items()],))
        state.setTimeoutTimestamp(min(call.timer_ms for call in calls.values()))
    else:
        state.remove()
    if reminders:
        yield pd.DataFrame(
            reminders, columns=["url", "link", "due_day", "moment", "capture_id"]
        )


def advance_call_state(
    call: Call, new_rows: Iterable[tuple], watermark_ms: int, lead_days: int
) -> tuple[Call | None, Iterable[tuple]]:
    """Advance a call's event time as far as its input is complete. Return the new state and any reminders now due.

    Input is complete up to the later of the watermark and the call's last arrival. Arrivals at exactly that time are
    buffered, since the next batch may contain more. The timer is set for the next pending event; if there is none, the
    returned state is None and the call is evicted.
    """
    clock, current = call.clock, call.held and Observation(*call.held)
    arrivals = _first_post_per_capture(
        Observation(*row)
        for rows in (call.waiting, new_rows)
        for row in rows
        if row[0] >= clock
    )
    cutoff = max(
        clock,
        (watermark_ms + 1) * _MILLISECOND,
        *(last.stored for last in arrivals[-1:]),
    )

    reminders = {}
    for arrival in [
        *(arrival for arrival in arrivals if arrival.stored < cutoff),
        None,
    ]:
        now = arrival.stored if arrival else cutoff
        if current and clock <= (remind_at := current.reminder_time(lead_days)) < min(
            now, current.expiry
        ):
            reminders.setdefault(
                current.due_day, (current.due_day, remind_at, current.capture_id)
            )
        is_newer = (
            current
            and arrival
            and (arrival.fetched, arrival.capture_id)
            > (current.fetched, current.capture_id)
        )
        if not current or current.expiry <= now or is_newer:
            current = arrival
        clock = now

    buffered = [list(arrival) for arrival in arrivals if arrival.stored >= clock]
    timer_candidates = (
        [clock]
        if buffered
        else [current.reminder_time(lead_days), current.expiry - 1] if current else []
    )
    if not timer_candidates:
        return None, reminders.values()
    # Spark fires a timer only after the watermark has passed it.
    timer_ms = (
        min(timestamp for timestamp in timer_candidates if timestamp >= clock)
        // _MILLISECOND
        - 1
    )
    return (
        Call(clock, current and list(current), buffered, timer_ms),
        reminders.values(),
    )


def _first_post_per_capture(observations: Iterable[Observation]) -> list[Observation]:
    return [
        next(posts)
        for _, posts in groupby(sorted(observations), attrgetter("capture_id"))
    ]
