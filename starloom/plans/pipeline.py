"""The warehouse runs: first load, daily load, rebuild and catch-up.

A run lands bronze, logs rejects, merges silver, versions gold and commits
its manifest last.  Runs are identified by their inputs (previous state, run
date, run timestamp), so asking for a run that already committed returns its
state, and a run that stopped midway is redone into the same folders.

Reject logs and bronze partitions are keyed by run date: re-running a date
replaces its rows rather than adding to them.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import date_lit
from starloom.operators.dedup import REPEATED, mark_repeated, reject_rows, repeated_keys, split_duplicates
from starloom.operators.erasure import erase_personal_data
from starloom.operators.history import (
    end_absent, insert_missing, scd1_upsert, scd2_on_arrival, scd2_on_change,
)
from starloom.operators.joins import sized_broadcast
from starloom.operators.keys import assign_surrogate_keys, first_keys, placeholder_row
from starloom.plans import bronze, gold, silver
from starloom.sources.schemas import (
    COUNTRY_DIM, CUSTSEGMENT_DIM, DATE_DIM, DIMENSIONS, ENTITIES, ORDERS_FACT,
)
from starloom.sources.store import (
    CLASS_COL, EMPTY_STATE, SPAN_COL, State, TableState, Warehouse, stable_id,
)
from starloom.sources.tables import Sources, read_source, read_table, source_fingerprint

GOLD_ORDER = ("country_dim", "date_dim", "customers_dim", "employees_dim", "suppliers_dim",
              "products_dim", "shippers_dim", "orders_fact")
PLACEHOLDERS = {
    "employees_dim": {"dwh_emp_key": 0, "employee_id": 0, "emp_name": "NE"},
    "products_dim": {"dwh_pro_key": 0, "product_id": 0, "product_name": "NP"},
}
# Tables whose live rows are partitioned by ranges of order ids, so that a load
# reads only the ranges its batch falls in. A range holds about SPAN_ROWS rows:
# every writing task adds a file to each range, so more ranges give smaller files.
SPANNED = ("silver.orders", "silver.order_details", "gold.orders_fact")
SPAN_ROWS, MAX_SPANS = 50_000_000, 1024
# Live pieces beyond this count are stored anew as one.
MAX_LIVE_SEGMENTS = 48
# The tables each gold table is rebuilt from.
GOLD_INPUTS = {
    "country_dim": ("silver.customers", "silver.employees", "silver.suppliers", "silver.orders"),
    "date_dim": (),
    "customers_dim": ("silver.customers", "gold.country_dim"),
    "employees_dim": ("silver.employees", "gold.country_dim"),
    "suppliers_dim": ("silver.suppliers", "gold.country_dim"),
    "shippers_dim": ("silver.shippers",),
    "products_dim": ("silver.products", "silver.categories", "gold.suppliers_dim"),
    "orders_fact": ("silver.orders", "silver.order_details", "gold.customers_dim",
                    "gold.employees_dim", "gold.shippers_dim", "gold.products_dim",
                    "gold.country_dim"),
}
# Independent tables of a run are written by concurrent Spark jobs.
PARALLEL_JOBS = 8
# Daily runs rebuild and compare only the fact rows of affected orders.
INCREMENTAL_FACT = True


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Submit independent Spark jobs from a thread pool; re-raise the first failure."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(PARALLEL_JOBS, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def default_run_ts(as_of: dt.date) -> dt.datetime:
    """The run timestamp used when none is given: 06:00 on the run date."""
    return dt.datetime.combine(as_of, dt.time(6, 0))


def with_inputs(tables: Iterable[str]) -> set[str]:
    """Some silver and gold tables, and all those they are built from."""
    found = set(tables)
    for t in tables:
        found |= with_inputs(GOLD_INPUTS[t.removeprefix("gold.")]) if t.startswith("gold.") else set()
    return found


def schema_of(table: str) -> T.StructType:
    """Layout of a warehouse table named ``layer.name``."""
    layer, name = table.split(".", 1)
    if layer == "bronze":
        return ENTITIES[name].schema
    if layer == "rejects":
        return ENTITIES[name].reject_schema
    if layer == "silver":
        return ENTITIES[name].silver
    return {"country_dim": COUNTRY_DIM, "date_dim": DATE_DIM,
            "custsegment_dim": CUSTSEGMENT_DIM,
            **{k: d.schema for k, d in DIMENSIONS.items()}}[name]


def key_of(table: str) -> tuple[str, ...]:
    """The natural key that tells the live rows of a silver or gold table apart."""
    layer, name = table.split(".", 1)
    known = ENTITIES if layer == "silver" else DIMENSIONS
    return tuple(known[name].key) if layer in ("silver", "gold") and name in known else ()


def read(wh: Warehouse, state: State, table: str, part: str = "all") -> DataFrame:
    """A table of a committed state: ``all`` rows, ``live`` rows or ``current`` versions."""
    ts, schema = state.tables.get(table, TableState()), schema_of(table)
    more = {"all": ts.fixed + ts.closed, "live": ts.fixed, "current": []}[part]
    if more and not ts.current:
        return wh.read_segments(more, schema)
    rows = wh.read_live(ts, schema, key_of(table))
    return rows.unionByName(wh.read_segments(more, schema)) if more else rows


def repeated_in(wh: Warehouse, first_load: State, name: str) -> DataFrame:
    """The keys of an entity's repeated rows, as a first load stored them."""
    return wh.spark.read.parquet(f"{wh.run_dir(first_load.run_id)}/stage/repeated/{name}")


def _in_spans(rows: DataFrame, span: int) -> DataFrame:
    """Rows with the number of their order's id range, for tables partitioned by it."""
    return rows.withColumn(SPAN_COL, F.expr(f"order_id div {span}")) if span else rows


def _span_width(orders: DataFrame, rows: int = 0) -> int:
    """Width of the id ranges for a table's first rows, as many as ``orders`` has or ``rows``."""
    n, low, high = orders.agg(F.count("order_id"), F.min("order_id"), F.max("order_id")).first()
    n = n and (rows or n)
    return -(-(high - low + 1) // min(MAX_SPANS, 1 + n // SPAN_ROWS)) if n else 1


def _live_near(wh: Warehouse, table: str, ts: TableState, ids: DataFrame) -> DataFrame:
    """The live rows of some records, read from their id ranges if the table has such."""
    spans = None
    if ts.span:  # at most as many numbers as the table has ranges
        spans = [r[0] for r in _in_spans(ids.select("order_id"), ts.span).select(SPAN_COL).distinct().collect()]
    return wh.read_live(ts, schema_of(table), key_of(table), spans=spans, near=ids)


@dataclass
class _Run:
    wh: Warehouse
    prev: State
    source_dir: str | Sources
    as_of: dt.date
    run_ts: dt.datetime
    kind: str
    run_id: str
    # Stored keys of more than one landed row, for the entities where they are known.
    repeated: dict[str, str] = field(default_factory=dict)
    # The silver and gold tables to load; empty for all.
    only: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        self.only = self.only or tuple(self.prev.meta.get("tables", ()))

    def loads(self, table: str) -> bool:
        return not self.only or table in self.only

    @property
    def entities(self) -> list[str]:
        return [name for name in ENTITIES if self.loads(f"silver.{name}")]

    @property
    def valid_on(self) -> dt.date:
        """The date on which an order may not lie in the future."""
        return self.as_of - dt.timedelta(days=self.kind == "late")

    @property
    def dir(self) -> str:
        return self.wh.run_dir(self.run_id)

    @property
    def erased(self) -> str | None:
        """Where the ids of customers are kept whose personal data no load may bring back."""
        return self.prev.meta.get("erased")

    def seg(self, state: dict, table: str) -> TableState | None:
        ts = state.get(table)
        return ts if ts is not None and (ts.current or ts.fixed or ts.closed) else None


def run_id_for(kind: str, as_of: dt.date, *inputs: object) -> str:
    return f"{kind}-{as_of.isoformat()}-{stable_id(kind, as_of, *inputs)}"


def run_initial(wh: Warehouse, source_dir: str, as_of: dt.date,
                 run_ts: dt.datetime | None = None, erased: str | None = None,
                tables: Iterable[str] = ()) -> State:
    """First full load on an empty warehouse.

    A committed load is found again as long as the source files are the same.
    ``erased`` names the stored ids of customers to load without personal data.
    ``tables`` narrows the load, and daily loads on top of it, to some silver and
    gold tables and those they are built from, unless a load of all tables is there.
    """
    run_ts = run_ts or default_run_ts(as_of)
    empty = replace(EMPTY_STATE, meta={"erased": erased}) if erased else EMPTY_STATE
    rid = run_id_for("initial", as_of, source_dir, run_ts, source_fingerprint(wh.spark, source_dir), *([erased] if erased else []))
    only = tuple(sorted(with_inputs(tables)))
    if only and wh.committed(rid) is None:
        rid = run_id_for("initial", as_of, rid, *only)
        return _execute(_Run(wh, empty, source_dir, as_of, run_ts, "initial", rid, only=only))
    return _execute(_Run(wh, empty, source_dir, as_of, run_ts, "initial", rid))


def run_daily(wh: Warehouse, prev: State, source_dir: str, as_of: dt.date,
              run_ts: dt.datetime | None = None) -> State:
    """Daily incremental load of the rows dated ``as_of - 1`` on top of ``prev``."""
    run_ts = run_ts or default_run_ts(as_of)
    rid = run_id_for("daily", as_of, prev.run_id, source_dir, run_ts, source_fingerprint(wh.spark, source_dir))
    return _execute(_Run(wh, prev, source_dir, as_of, run_ts, "daily", rid))


def run_late(wh: Warehouse, prev: State, source_dir: str, as_of: dt.date,
             run_ts: dt.datetime | None = None) -> State:
    """A daily load that also takes the late rows that arrived before ``as_of``, however old.

    Every record such a row belongs to is loaded as a full load would on the
    day before, so an older change never replaces a newer one.
    """
    run_ts = run_ts or default_run_ts(as_of)
    rid = run_id_for("late", as_of, prev.run_id, source_dir, run_ts, source_fingerprint(wh.spark, source_dir))
    return _execute(_Run(wh, prev, source_dir, as_of, run_ts, "late", rid))


def daily_states(wh: Warehouse, base: State, source_dir: str, first: dt.date, last: dt.date,
                 ) -> Iterator[State]:
    """The state after the daily load of each date from ``first`` to ``last``, in order.

    Each completed date is a committed run, so a stopped catch-up resumes
    after the last completed date, and completed dates are not redone.
    """
    state, day = base, first
    while day <= last:
        state = run_daily(wh, state, source_dir, day)
        yield state
        day += dt.timedelta(days=1)


def catch_up(wh: Warehouse, base: State, source_dir: str, first: dt.date, last: dt.date,
             ) -> State:
    """The state after the daily loads of all dates from ``first`` to ``last``."""
    state = base
    for state in daily_states(wh, base, source_dir, first, last):
        pass
    return state


def state_on(wh: Warehouse, state: State, day: dt.date) -> State:
    """The state that the last load dated ``day`` or earlier left, or else the first load.

    Goes back no further than the last erasure, as earlier states hold what it erased.
    """
    while state.meta["kind"] not in ("initial", "erasure") and dt.date.fromisoformat(state.meta["as_of"]) > day:
        state = wh.committed(state.meta["prev"])
    return state


def _stored_anew(wh: Warehouse, table: str, ts: TableState, folder: str) -> TableState:
    """The table with one piece of live and one of closed rows at most."""
    parts = [SPAN_COL] if ts.span else None
    current, closed = ts.current, ts.closed
    if len(current) > 1 or ts.ended:
        live = wh.read_live(ts, schema_of(table), key_of(table))
        current = [wh.write(_in_spans(live, ts.span), f"{folder}/live", parts)]
    if len(closed) > 1:
        closed = [wh.write(_in_spans(wh.read_segments(closed, schema_of(table)), ts.span), f"{folder}/closed", parts)]
    return replace(ts, current=current, closed=closed, ended=[])


def compact_history(wh: Warehouse, state: State) -> State:
    """Store each silver and gold table as one piece of live and one of closed rows.

    No row changes. Once all pieces are complete, they take the old ones' place
    in the run's state in one step. Readers that hold the old state can finish,
    so its files stay.
    """
    folder = f"{wh.run_dir(state.run_id)}/compact-{stable_id(state.to_json())}"
    names = [t for t in state.tables if t.startswith(("silver.", "gold."))]
    tables = run_concurrently({
        t: (lambda t=t: _stored_anew(wh, t, state.tables[t], f"{folder}/{t.replace('.', '/')}")) for t in names})
    if all(tables[t] == state.tables[t] for t in names):
        return state
    return wh.commit(state.with_tables(state.run_id, state.meta, tables))


def rebuild(wh: Warehouse, source_dir: str, as_of: dt.date,
            run_ts: dt.datetime | None = None) -> State:
    """Empty every layer and reload as a first load.

    The load fills a new generation of the warehouse, in which every table
    starts empty, and the warehouse moves there in one step once it is
    complete. From then on no job finds an earlier run, and the segment table
    is empty too. Files of earlier generations are left for their readers;
    ``Warehouse.outdated`` names their folders. Erased customers stay erased.
    """
    fresh = wh.next_generation()
    state = run_initial(fresh, source_dir, as_of, run_ts, wh.head.meta.get("erased") if wh.head else None)
    wh.move(generation=fresh.present["generation"], run=state.run_id, segments=None)
    return state


# --- one run -------------------------------------------------------------------

_RUN_LOCKS: dict[str, threading.Lock] = {}
_RUN_LOCKS_GUARD = threading.Lock()


def _run_lock(run: _Run) -> threading.Lock:
    """One lock per run folder: callers in one process asking for the same run wait."""
    with _RUN_LOCKS_GUARD:
        return _RUN_LOCKS.setdefault(run.dir, threading.Lock())


def _execute(run: _Run) -> State:
    with _run_lock(run):
        return _execute_unlocked(run)


def _execute_unlocked(run: _Run) -> State:
    done = run.wh.committed(run.run_id)
    if done is not None:
        return done
    tables: dict[str, TableState] = {}
    _bronze(run, tables)
    _silver(run, tables)
    _gold(run, tables)
    meta = {"kind": run.kind, "as_of": run.as_of.isoformat(), "run_ts": run.run_ts.isoformat(),
            "prev": run.prev.run_id, "source_dir": str(run.source_dir), **({"erased": run.erased} if run.erased else {}),
            **({"tables": list(run.only)} if run.only else {})}
    state = run.prev.with_tables(run.run_id, meta, tables)
    run.wh.commit(state)
    return state


def _bronze(run: _Run, tables: dict) -> None:
    spark, wh = run.wh.spark, run.wh
    names, again = run.entities, None
    if run.kind == "initial":  # lands every order, so that the same ids are repeated there
        if "orders" in names or "order_details" in names:
            again = repeated_keys(read_source(spark, run.source_dir, "orders"), ["order_id"])
            run.repeated["orders"] = wh.write(again, f"{run.dir}/stage/repeated/orders")
            again = spark.read.parquet(run.repeated["orders"])
        extracts, label = bronze.full_extract(spark, run.source_dir, run.as_of, again, names), f"full_{run.as_of}"
        if "order_details" in names:  # lines are together by order here, where they take its date
            extracts["order_details"] = mark_repeated(extracts["order_details"], ENTITIES["order_details"].key)
    else:
        label = f"day_{run.as_of - dt.timedelta(days=1)}"
        if run.kind == "late":
            extracts = {n: df for n, df in bronze.late_extract(spark, run.source_dir, run.as_of).items() if n in names}
        else:
            extracts = bronze.daily_extract(spark, run.source_dir, run.as_of, names)
    if run.erased:
        customers = spark.read.schema("customer_id string").parquet(run.erased)
        extracts |= {name: erase_personal_data(extracts[name], customers) for name in ("customers", "orders") if name in extracts}
    paths = run_concurrently({
        name: (lambda df=df, name=name: wh.write(df, f"{run.dir}/bronze/{name}/extract={label}"))
        for name, df in extracts.items()})
    for name, path in paths.items():
        tables[f"bronze.{name}"] = TableState(current=[path])


def _silver(run: _Run, tables: dict) -> None:
    results = run_concurrently({
        name: (lambda name=name: _silver_entity(run, name, tables[f"bronze.{name}"].current[0]))
        for name in run.entities})
    for name, (rejects, merged) in results.items():
        tables[f"rejects.{name}"] = rejects
        tables[f"silver.{name}"] = merged


def _silver_entity(run: _Run, name: str, bronze_path: str) -> tuple[TableState, TableState]:
    """Split duplicates, log rejects, cleanse and merge one entity."""
    spark, wh = run.wh.spark, run.wh
    spec = ENTITIES[name]
    marked = run.kind == "initial" and name == "order_details"
    landed = T.StructType([*spec.schema.fields, *([T.StructField(REPEATED, T.BooleanType())] if marked else [])])
    bronze_df = read_table(spark, bronze_path, landed, with_row_id=True)
    # Reject rows are kept per run date: a date applied again replaces them.
    date_tag = f"run_date={run.as_of}"
    rej_path = f"{run.dir}/rejects/{name}/{date_tag}"
    prev_rej = run.prev.tables.get(f"rejects.{name}", TableState())
    kept_rej = [p for p in prev_rej.current if not p.endswith(f"/{date_tag}")]
    prev_silver = run.seg(run.prev.tables, f"silver.{name}")
    if prev_silver is not None and spark.read.parquet(bronze_path).count() == 0:
        # An empty extract rejects nothing and changes no silver row.
        return TableState(current=kept_rej), prev_silver.unchanged()
    if name not in run.repeated:
        keys = bronze_df.where(REPEATED).select(*spec.key).distinct() if marked else repeated_keys(bronze_df, spec.key)
        run.repeated[name] = wh.write(keys, f"{run.dir}/stage/repeated/{name}")
    again = F.col(REPEATED) if marked else spark.read.parquet(run.repeated[name])
    payload, copies = split_duplicates(bronze_df, spec.key, spec.order, again)
    rejects = reject_rows(copies, spec.key, spec.reject_cols, spec.reason, run.run_ts)
    if name == "orders":
        rejects = rejects.unionByName(silver.invalid_orders(payload, run.valid_on, run.run_ts))
    wh.write(rejects, rej_path)
    rejects_state = TableState(current=kept_rej + [rej_path])
    batch = silver.cleanse(name, payload, run.valid_on)
    return rejects_state, _merge_silver(run, name, batch, bronze_df)


def _merge_silver(run: _Run, name: str, batch: DataFrame, landed: DataFrame) -> TableState:
    spark, wh, table = run.wh.spark, run.wh, f"silver.{name}"
    spec = ENTITIES[name]
    prev = run.seg(run.prev.tables, table)
    base = f"{run.dir}/silver/{name}"
    if prev is None:
        span = _span_width(landed) if table in SPANNED else 0
        path = wh.write(_in_spans(batch, span), f"{base}/open", [SPAN_COL] if span else None)
        return TableState(current=[path], changed=[path], span=span)
    if not spec.history:
        target = wh.read_segments(prev.current, spec.silver)
        up = scd1_upsert(target, batch, spec.key, spec.silver)
        path = wh.write(up, f"{base}/table", [CLASS_COL])
        return TableState(current=[path], changed=[f"{path}#open"])
    batch_path = wh.write(batch, f"{run.dir}/stage/batch/{name}")
    batch = spark.read.schema(spec.silver).parquet(batch_path)
    touched = (landed if run.kind == "late" else batch).select(*spec.key).distinct()
    # Only live rows whose key is in the batch take part; the rest stay where they are.
    live = _live_near(wh, table, prev, sized_broadcast(touched))
    diff = scd2_on_arrival(live, batch, spec.key, spec.silver)
    if run.kind == "late":  # a late row can also show that a record should not be there
        diff = diff.unionByName(end_absent(live, batch, spec.key, run.valid_on))
    path = wh.write(_in_spans(diff, prev.span), f"{base}/diff", [CLASS_COL, *([SPAN_COL] if prev.span else [])])
    return _merged(run, table, prev, path, [f"{path}#open"])


def _merged(run: _Run, table: str, prev: TableState, diff: str, opened: list[str]) -> TableState:
    """A table's state after a merge, from the classified rows in ``diff``."""
    counts = run.wh.class_counts(diff)
    if not counts:
        return prev.unchanged()
    n_open, n_close = counts.get("open", 0), counts.get("close", 0)
    merged = prev.after(opened if n_open else [], n_open, f"{diff}#close" if n_close else None, n_close)
    if len(merged.current) > MAX_LIVE_SEGMENTS:
        merged = _stored_anew(run.wh, table, merged, f"{run.dir}/{table.replace('.', '/')}/compacted")
    return merged


def _gold(run: _Run, tables: dict) -> None:
    spark, wh = run.wh.spark, run.wh

    def live(table: str, near: DataFrame | None = None) -> DataFrame:
        ts = tables.get(table) or run.prev.tables.get(table, TableState())
        if near is not None:
            return _live_near(wh, table, ts, near)
        return wh.read_live(ts, schema_of(table), key_of(table))

    def opened(table: str) -> DataFrame:
        return wh.read_segments(tables[table].changed, schema_of(table))

    # Country: only upper-case forms not yet present are added.  Rows loaded
    # earlier have theirs, so only the rows this run opened can bring new ones.
    # The calendar, written once, is built alongside.
    def build_country() -> TableState:
        groups = gold.country_groups(*[opened(f"silver.{n}") for n in ("customers", "employees", "suppliers", "orders")])
        prev_c = run.seg(run.prev.tables, "gold.country_dim")
        existing = read(wh, run.prev, "gold.country_dim")
        fresh = insert_missing(existing, groups, F.upper("country_name"),
                               F.col("country_upper")).select("country_name")
        path, nxt = assign_surrogate_keys(
            wh, fresh, ["country_name"], "country_dim_key", prev_c.next_key if prev_c else 1,
            f"{run.dir}/stage/keys/country_dim", f"{run.dir}/gold/country_dim/new", COUNTRY_DIM)
        first_key = prev_c.next_key if prev_c else 1
        return TableState(current=(prev_c.current if prev_c else []) + ([path] if path else []),
                          next_key=nxt, changed=[path] if path else [],
                          changed_rows=nxt - first_key)

    def build_calendar() -> TableState:
        if run.seg(run.prev.tables, "gold.date_dim") is None:
            return TableState(current=[wh.write(gold.date_dim(spark), f"{run.dir}/gold/date_dim")])
        return run.prev.tables["gold.date_dim"]

    shared = {"country_dim": build_country, "date_dim": build_calendar}
    for name, ts in run_concurrently({n: f for n, f in shared.items() if run.loads(f"gold.{n}")}).items():
        tables[f"gold.{name}"] = ts
    country = live("gold.country_dim")

    sources = {
        "customers_dim": lambda: gold.customers_source(live("silver.customers"), country),
        "employees_dim": lambda: gold.employees_source(live("silver.employees"), country),
        "suppliers_dim": lambda: gold.suppliers_source(live("silver.suppliers"), country),
        "products_dim": lambda: gold.products_source(
            live("silver.products"), live("silver.categories"), live("gold.suppliers_dim")),
        "shippers_dim": lambda: gold.shippers_source(live("silver.shippers")),
        "orders_fact": lambda: gold.fact_source(
            live("silver.orders"), live("silver.order_details"), live("gold.customers_dim"),
            live("gold.employees_dim"), live("gold.shippers_dim"), live("gold.products_dim"),
            country),
    }
    # These take each record from one silver row, so that only records whose row
    # this run opened can differ from the dimension's.
    by_record = {
        "customers_dim": lambda: gold.customers_source(opened("silver.customers"), country),
        "employees_dim": lambda: gold.employees_source(opened("silver.employees"), country),
        "suppliers_dim": lambda: gold.suppliers_source(opened("silver.suppliers"), country),
        "shippers_dim": lambda: gold.shippers_source(opened("silver.shippers")),
    }
    # Dimensions that depend only on silver run together; products need the
    # new supplier rows, and the fact needs every dimension.  A table whose
    # inputs are all unchanged keeps its state: its rebuilt source would equal
    # its live rows.
    for group in (("customers_dim", "employees_dim", "suppliers_dim", "shippers_dim"),
                  ("products_dim",), ("orders_fact",)):
        todo = {}
        for name in (n for n in group if run.loads(f"gold.{n}")):
            prev_ts = run.seg(run.prev.tables, f"gold.{name}")
            if prev_ts is not None and all(
                    tables.get(i) == run.prev.tables.get(i) for i in GOLD_INPUTS[name]):
                tables[f"gold.{name}"] = prev_ts.unchanged()
            elif name == "orders_fact" and prev_ts is None:
                todo[name] = (lambda: _first_fact(run, live, country))
            elif name == "orders_fact" and INCREMENTAL_FACT:
                todo[name] = (lambda: _version_fact_incrementally(run, tables, live, country))
            elif name in by_record and prev_ts is not None:
                todo[name] = (lambda name=name: _version_records(run, name, by_record[name]()))
            else:
                todo[name] = (lambda name=name: _version_dimension(run, name, sources[name]()))
        for name, ts in run_concurrently(todo).items():
            tables[f"gold.{name}"] = ts


def _version_dimension(run: _Run, name: str, source: DataFrame, live: DataFrame | None = None) -> TableState:
    """Version a gold table against its rebuilt source; ``live`` narrows the comparison."""
    wh, table = run.wh, f"gold.{name}"
    dim = DIMENSIONS[name]
    prev = run.seg(run.prev.tables, table)
    base = f"{run.dir}/gold/{name}"
    if prev is None:
        fixed = []
        if name in PLACEHOLDERS:
            fixed = [wh.write(placeholder_row(wh.spark, dim.schema, PLACEHOLDERS[name]),
                              f"{base}/placeholder")]
        # Materialise the source once; counting and range sampling then read files.
        source = wh.spark.read.parquet(wh.write(source, f"{run.dir}/stage/source/{name}"))
        span = _span_width(source) if table in SPANNED else 0
        path, nxt = _keyed(run, name, source, span, 1)
        kept = [path] if path else []
        return TableState(current=kept, fixed=fixed, next_key=nxt, changed=kept, changed_rows=nxt - 1, span=span)
    live = wh.read_live(prev, dim.schema, dim.key) if live is None else live
    diff = scd2_on_change(live, source, dim.key, dim.tracked, dim.schema, run.as_of,
                          dim.surrogate, dim.flag)
    diff = close_empty_orders(diff, run.as_of) if name == "orders_fact" else diff
    dpath = wh.write(_in_spans(diff.where(F.col(CLASS_COL) != "keep"), prev.span), f"{base}/diff",
                     [CLASS_COL, *([SPAN_COL] if prev.span else [])])
    path, nxt = _keyed(run, name, wh.read_segments([f"{dpath}#open"], dim.schema), prev.span, prev.next_key)
    return replace(_merged(run, table, prev, dpath, [path] if path else []), next_key=nxt)


def _version_records(run: _Run, name: str, source: DataFrame) -> TableState:
    """Version the records of a dimension that ``source`` holds; all others stay as they are."""
    table = f"gold.{name}"
    keys = sized_broadcast(source.select(*DIMENSIONS[name].key).distinct())
    return _version_dimension(run, name, source, _live_near(run.wh, table, run.prev.tables[table], keys))


def _keyed(run: _Run, name: str, opened: DataFrame, span: int, first: int) -> tuple[str | None, int]:
    """Write a gold table's new rows under new surrogates."""
    dim = DIMENSIONS[name]
    return assign_surrogate_keys(
        run.wh, _in_spans(opened, span), list(dim.key), dim.surrogate, first, f"{run.dir}/stage/keys/{name}",
        f"{run.dir}/gold/{name}/new", dim.schema, [SPAN_COL] if span else None)


def close_empty_orders(diff: DataFrame, as_of: dt.date) -> DataFrame:
    """Close the row that stood for an order without lines once the order has lines."""
    has_lines = F.max(F.col("source_product_id") != 0).over(Window.partitionBy("order_id"))
    over = (F.col("_class") == "keep") & (F.col("source_product_id") == 0) & F.col("_has_lines")
    closed = {"valid_to": date_lit(as_of - dt.timedelta(days=1)), "is_valid": F.lit(False),
              "_class": F.lit("close")}
    return (diff.withColumn("_has_lines", has_lines)
            .withColumns({c: F.when(over, v).otherwise(F.col(c)) for c, v in closed.items()})
            .drop("_has_lines"))


def _affected_orders(run: _Run, tables: dict, live: Callable[[str], DataFrame]) -> DataFrame:
    """Orders whose fact rows can differ from the live ones after this run.

    Those are orders with a new or changed silver order or line, and orders
    that reference a customer, employee, shipper or product that opened a new
    surrogate in this run.  Every other order's rebuilt rows would equal its
    live rows on the tracked columns.
    """
    wh = run.wh

    def changed(table: str, column: str) -> DataFrame | None:
        ts = tables[table]
        if not ts.changed:
            return None
        keys = wh.read_segments(ts.changed, schema_of(table)).select(F.col(column).alias("_k"))
        return sized_broadcast(keys.distinct(), rows=ts.changed_rows)

    parts = [c for c in (changed("silver.orders", "order_id"),
                         changed("silver.order_details", "order_id")) if c is not None]
    # Orders found by an ended version alone are compared too, which changes nothing.
    orders, lines = (wh.read_segments(tables[t].current, schema_of(t)) for t in ("silver.orders", "silver.order_details"))
    for table, column, natural, rows in (
            ("gold.customers_dim", "customer_id", "customer_id", orders),
            ("gold.employees_dim", "employee_id", "employee_id", orders),
            ("gold.shippers_dim", "ship_via", "shipper_id", orders),
            ("gold.products_dim", "product_id", "product_id", lines)):
        keys = changed(table, natural)
        if keys is not None:
            parts.append(rows.join(keys, rows[column] == keys["_k"], "left_semi")
                         .select(F.col("order_id").alias("_k")))
    if not parts:
        return wh.spark.createDataFrame([], "order_id long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select(F.col("_k").alias("order_id"))


def _first_fact(run: _Run, live: Callable[..., DataFrame], country: DataFrame) -> TableState:
    """The fact of a first load, numbered by order and product.

    The number of lines per order gives each order its first surrogate, so the
    fact's rows take theirs where orders meet their lines, and are stored once.
    """
    wh, dim, stage = run.wh, DIMENSIONS["orders_fact"], f"{run.dir}/stage"
    orders = gold.fact_orders(live("silver.orders"), live("gold.customers_dim"), live("gold.employees_dim"),
                              live("gold.shippers_dim"), country)
    orders = wh.spark.read.parquet(wh.write(orders, f"{stage}/source/orders_fact"))
    lines = live("silver.order_details")
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    sizes = orders.select("order_id").join(counts, "order_id", "left").withColumn("_lines", F.coalesce("_lines", F.lit(1)))
    starts, nxt = first_keys(wh, sizes, "order_id", "_lines", 1, f"{stage}/keys/orders_fact")
    if nxt == 1:
        return TableState()
    within = F.row_number().over(Window.partitionBy("order_id").orderBy("source_product_id"))
    start = F.coalesce("_start", F.lit(1))  # an order without an id comes first
    rows = (gold.fact_rows(orders, lines, live("gold.products_dim")).join(starts, "order_id", "left")
            .withColumn(dim.surrogate, start + within - 1).select(*dim.schema.names))
    span = _span_width(orders, nxt - 1)
    path = wh.write(_in_spans(rows, span), f"{run.dir}/gold/orders_fact/new", [SPAN_COL])
    return TableState(current=[path], next_key=nxt, changed=[path], changed_rows=nxt - 1, span=span)


def _version_fact_incrementally(run: _Run, tables: dict, live: Callable[..., DataFrame],
                                country: DataFrame) -> TableState:
    """Version the fact by rebuilding and comparing only the affected orders.

    Equal to comparing the whole rebuilt fact with the whole live fact: rows
    of unaffected orders would all be kept, so they are neither rebuilt nor
    compared, and stay in the segments that hold them.
    """
    wh = run.wh
    dim = DIMENSIONS["orders_fact"]
    prev = run.seg(run.prev.tables, "gold.orders_fact")
    ids_path = wh.write(_affected_orders(run, tables, live), f"{run.dir}/stage/affected_orders")
    ids = wh.spark.read.parquet(ids_path)
    n_ids = ids.count()
    if n_ids == 0:
        return prev.unchanged()
    ids = sized_broadcast(ids, rows=n_ids)
    source = gold.fact_source(
        live("silver.orders", ids), live("silver.order_details", ids),
        live("gold.customers_dim"), live("gold.employees_dim"), live("gold.shippers_dim"),
        live("gold.products_dim"), country)
    facts = _live_near(wh, "gold.orders_fact", prev, ids)
    return _version_dimension(run, "orders_fact", source, facts)
