"""Keeping one warehouse up to date from day to day.

The warehouse remembers its present state. Each function here goes on from
that state, in whatever process it was left, and moves the warehouse in one
step once its work is complete. Stopped work is done again by the next call.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame

from starloom.plans import erasure, jobs, pipeline
from starloom.sources.store import State, Warehouse


def _last_day(state: State) -> dt.date:
    return dt.date.fromisoformat(state.meta["as_of"])


def first_load(wh: Warehouse, source_dir: str, as_of: dt.date) -> State:
    """Load an empty warehouse. A loaded one stays as it is; ``rebuild`` starts it anew."""
    if wh.head is None:
        wh.move(run=pipeline.run_initial(wh, source_dir, as_of).run_id)
    return wh.head


def load_until(wh: Warehouse, source_dir: str, last: dt.date, late: bool = False) -> State:
    """Run the daily load of every day after the last one loaded, up to ``last``.

    With ``late``, the last of them also takes the rows that arrived after
    their own day's load. Days already loaded are not loaded again.
    """
    if wh.head is None:
        raise ValueError("the warehouse is empty; run first_load before daily loads")
    day = _last_day(wh.head) + dt.timedelta(days=1)
    while day <= last:
        load = pipeline.run_late if late and day == last else pipeline.run_daily
        wh.move(run=load(wh, wh.head, source_dir, day).run_id)
        day += dt.timedelta(days=1)
    return wh.head


def roll_back(wh: Warehouse, to: dt.date) -> State:
    """Take back the loads dated after ``to``, so that they can be repeated from corrected sources."""
    state = pipeline.state_on(wh, wh.head, to)
    if state.run_id != wh.head.run_id:
        wh.move(run=state.run_id)
    return state


def compact(wh: Warehouse) -> State:
    """Store the present history in few pieces, without changing a row."""
    return pipeline.compact_history(wh, wh.head)


def rebuild(wh: Warehouse, source_dir: str, as_of: dt.date) -> State:
    """Discard all history and load the sources as a first load."""
    return pipeline.rebuild(wh, source_dir, as_of)


def refresh_segments(wh: Warehouse) -> DataFrame:
    """Label customers as of the last load in the stored segment table, and return it."""
    return jobs.refresh_segments(wh, wh.head, _last_day(wh.head))


def erase_customers(wh: Warehouse, customer_ids: Collection[str]) -> State:
    """Erase customers' personal data from every table and all history, and keep later loads from bringing it back.

    ``erasure.files_before_erasure`` lists the stored files that may still hold it.
    """
    ids = wh.spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    state = erasure.erase_customers(wh, wh.head, ids)
    if state.run_id != wh.head.run_id:
        wh.move(run=state.run_id)
    return state
