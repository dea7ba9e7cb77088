"""A versioned table store for the warehouse's job outputs.

Plain Parquet has no transactions, so each run writes its tables to folders of
its own and then one commit record, a small file that names the current folders
of every table. Readers take the newest record. A run that stops before its
commit leaves folders nobody points at, and a run during which another one
committed is refused, so no run undoes what another stored.

Large tables are kept in parts: the ledger by settlement month, staging,
couriers and deliveries by a hash of their key. A merge reads and writes only the
parts its rows fall into; the record keeps pointing at the others. Parts that no
run has written yet are read from the table the store was started from.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierpay.operators.merge import in_order, numbered, unmatched, upsert
from courierpay.schemas import DDL, schema
from courierpay.session import scratch_dir
from courierpay.sources.files import SharedFiles
from courierpay.sources.warehouse import Warehouse

MONTHS = {"dm_courier_ledger": ["settlement_year", "settlement_month"]}
BUCKET_KEYS = {"stg_couriers": "object_value", "stg_deliveries": "object_value", "dm_couriers": "courier_id",
               "dm_deliveries": "order_id", "delivery_versions": "order_id", "delivery_fields": "id"}
# A table gets as many buckets as its rows fill when the store first writes it.
ROWS_PER_BUCKET = 1_000_000
SIZED_LIKE = {"delivery_versions": "dm_deliveries", "delivery_fields": "stg_deliveries"}
FEWEST_BUCKETS, MOST_BUCKETS = 16, 4096
FILES_PER_MONTH = 16  # so that a busy month is written by several tasks

T = TypeVar("T")


class OutdatedRun(RuntimeError):
    """Another run committed since this one started; nothing of this run was stored."""


@dataclass(frozen=True)
class Version:
    """Where the parts of one table lie. ``whole`` is false while some are still those of the given table."""

    parts: dict[str, str | None] = field(default_factory=dict)
    whole: bool = True
    buckets: int = 0
    top_id: int = 0


@dataclass(frozen=True)
class Commit:
    """The state after a run: all tables, and the latest run of each kind."""

    number: int = 0
    latest: dict[str, str] = field(default_factory=dict)
    tables: dict[str, Version] = field(default_factory=dict)


def part_columns(table: str, buckets: int) -> dict[str, Column]:
    """The columns a table's parts are told by; none for a table kept in one piece."""
    if table in MONTHS:
        return {name: F.col(name) for name in MONTHS[table]}
    if table in BUCKET_KEYS and buckets:
        return {"bucket": F.pmod(F.xxhash64(BUCKET_KEYS[table]), F.lit(buckets))}
    return {}


def part_name(table: str, buckets: int) -> Column:
    return F.concat_ws("/", *(F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in part_columns(table, buckets).items()))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)

    def newest(self) -> Commit:
        """The state as of the newest commit (empty before the first)."""
        names = [n for n in self.files.names(f"{self.root}/_commits") if n.endswith(".json")]
        return self.commit_at(int(names[-1].removesuffix(".json"))) if names else Commit()

    def _record(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def commit_at(self, number: int) -> Commit:
        state = json.loads(self.files.read(self._record(number)))
        return Commit(number, state["latest"], {table: Version(**v) for table, v in state["tables"].items()})

    def add(self, commit: Commit) -> None:
        """Store ``commit`` in one atomic step, unless another one has its number."""
        state = {"latest": commit.latest, "tables": {table: asdict(v) for table, v in commit.tables.items()}}
        if not self.files.create(self._record(commit.number), json.dumps(state)):
            raise OutdatedRun(f"commit {commit.number} of {self.root} was made by another run meanwhile")

    def unused(self, keep: int = 10) -> list[str]:
        """Folders of runs that none of the last ``keep`` commits reads, for a clean-up while no run is at work."""
        last = self.newest().number
        used = {f"{table}/{path.split('/')[0]}" for n in range(max(1, last - keep + 1), last + 1)
                for table, version in self.commit_at(n).tables.items() for path in version.parts.values() if path}
        tables = [t for t in self.files.names(self.root) if not t.startswith("_")]
        return [f"{self.root}/{table}/{run}" for table in tables for run in self.files.names(f"{self.root}/{table}") if f"{table}/{run}" not in used]

    def read(self, table: str, version: Version, given: DataFrame | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, or of the parts ``only`` names."""
        wanted = version.parts if only is None else {part: version.parts[part] for part in only if part in version.parts}
        paths = [f"{self.root}/{table}/{path}" for path in wanted.values() if path]
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if table in DDL:
            reader = reader.schema(schema(table))
        stored = reader.parquet(*paths).drop("run", "bucket") if paths else None
        if table in DDL and stored is not None:
            stored = stored.select(*schema(table).names)
        if version.whole or given is None:
            return self.spark.createDataFrame([], schema(table)) if stored is None else stored
        name = part_name(table, version.buckets)
        rest = given.where(~name.isin(list(version.parts)) if only is None else name.isin([part for part in only if part not in version.parts]))
        return rest if stored is None else stored.unionByName(rest.select(*stored.columns))

    def current(self, base: Warehouse, commit: Commit | None = None) -> Warehouse:
        """``base`` with every committed table swapped for its newest version."""
        tables = (commit or self.newest()).tables
        given = lambda table, version: None if version.whole else base.table(table)
        return base.replace(**{table: self.read(table, version, given(table, version)) for table, version in tables.items()})

    def write(self, run: str, table: str, df: DataFrame, buckets: int = 0) -> dict[str, str]:
        """Write ``df`` to a new folder; returns the folder of each part."""
        folder = f"run={run}-{uuid.uuid4().hex[:8]}"
        path, parts = f"{self.root}/{table}/{folder}", part_columns(table, buckets)
        if not parts:
            df.write.parquet(path)
            return {"": folder}
        spread = [F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_MONTH))] if table in MONTHS else []
        df.withColumns(parts).repartition(*parts, *spread).write.partitionBy(*parts).parquet(path)
        found = [""]
        for _ in parts:
            found = [f"{above}/{name}".lstrip("/") for above in found for name in self.files.names(f"{path}/{above}") if "=" in name]
        return {part: f"{folder}/{part}" for part in found}


class Run:
    """One run over a store: each table it puts is stored at once and read by the steps after it.

    Others see the tables, load state included, only after :meth:`commit`.
    Tables whose name begins with an underscore are working data of the run and
    go when it is committed.
    """

    def __init__(self, store: TableStore, name: str, base: Warehouse, kind: str | None = None):
        self.store, self.name, self.base, self.kind = store, name, base, kind
        self.start = store.newest()
        self.versions = dict(self.start.tables)
        self.tables = store.current(base, self.start)
        self.working: list[str] = []

    def put(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the whole table."""
        buckets = self._version(table).buckets if table in BUCKET_KEYS else 0
        parts = self.store.write(self.name, table, df, buckets)
        if table.startswith("_"):
            self.working += [f"{self.store.root}/{table}/{path}" for path in parts.values()]
        return self._take(table, Version(parts, True, buckets))

    def add_part(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the part ``part`` of a table whose parts are named by its writer."""
        version = self.versions.get(table, Version())
        return self._take(table, replace(version, parts={**version.parts, part: self.store.write(self.name, table, df)[""]}))

    def put_parts(self, table: str, df: DataFrame, touched: Sequence[str]) -> DataFrame:
        """Store ``df`` as the parts ``touched`` of the table; all others stay as they are."""
        before, seen = self._version(table), Observation()
        if not touched:
            return self._take(table, before)
        written = self.store.write(self.name, table, df.observe(seen, F.max("id").alias("top")), before.buckets)
        version = replace(before, parts={**before.parts, **dict.fromkeys(touched), **written}, top_id=max(before.top_id, seen.get["top"] or 0))
        return self._take(table, replace(version, whole=before.whole or self._all_written(table, version)))

    def _all_written(self, table: str, version: Version) -> bool:
        """Whether no rows are left that are still read from the given table."""
        if version.buckets:
            return len(version.parts) == version.buckets
        return self.store.read(table, replace(version, parts=dict.fromkeys(version.parts)), self.base.table(table)).isEmpty()

    def merge(self, table: str, source: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Merge ``source`` (one row per key) into the table; only the parts its rows fall into are read and written.

        Matched rows keep their id and take ``values``; others are added with new
        ids above all earlier ones, which rise in the given ``order`` of the source.
        """
        version, seen = self._version(table), Observation()
        name = part_name(table, version.buckets)
        source = self.put(f"_{table}", in_order(source, order).observe(seen, F.collect_set(name).alias("parts")))
        touched = seen.get["parts"]
        target = self.parts(table, touched)
        fresh = numbered(unmatched(source, target, keys), version.top_id)
        return self.put_parts(table, upsert(target, source, keys, values, fresh), touched)

    def numbered(self, table: str, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """``rows``, stored, with ids above all that the table ever held."""
        return numbered(self.put(f"_{table}", in_order(rows, order)), self._version(table).top_id)

    def touched(self, table: str, rows: DataFrame) -> list[str]:
        """The parts of a table that ``rows`` fall into; at most as many as it has."""
        return [r.part for r in rows.select(part_name(table, self._version(table).buckets).alias("part")).distinct().collect()]

    def parts(self, table: str, names: Iterable[str]) -> DataFrame:
        """The rows of some parts of a table."""
        version = self._version(table)
        return self.store.read(table, version, None if version.whole else self.base.table(table), names)

    def _version(self, table: str) -> Version:
        """The table's version; for one the store has not written yet, that of the given table."""
        version = self.versions.get(table)
        if version is None or not version.top_id:
            like = SIZED_LIKE.get(table, table)
            rows, top = self.tables.table(like).agg(F.count("*"), F.max("id")).first()
            buckets = min(MOST_BUCKETS, max(FEWEST_BUCKETS, rows // ROWS_PER_BUCKET)) if table in BUCKET_KEYS else 0
            version = replace(version or Version({}, like != table, buckets), top_id=top or 0)
            self.versions[table] = version
        return version

    def _take(self, table: str, version: Version) -> DataFrame:
        self.versions[table] = version
        stored = self.store.read(table, version, None if version.whole else self.base.table(table))
        self.tables = self.tables.replace(**{table: stored})
        return stored

    def commit(self) -> None:
        """Make the run's tables current; refused if another run committed since this one started."""
        latest = {**self.start.latest, **({self.kind: self.name} if self.kind else {})}
        tables = {t: v for t, v in self.versions.items() if not t.startswith("_") and (v.parts or v.whole)}
        self.store.add(Commit(self.start.number + 1, latest, tables))
        for folder in self.working:
            self.store.files.delete(folder)


def start_run(spark: SparkSession, source: str, job: str, root: str | None = None) -> Run:
    """A run of ``job`` over the tables at ``source``, as the store at ``root`` (default: a new one) has them."""
    return Run(TableStore(spark, root or scratch_dir(spark, job)), job, Warehouse.at(spark, source))


def run_until_stored(start: Callable[[], Run], work: Callable[[Run], T], attempts: int = 5) -> T:
    """Do ``work`` in a new run and commit it; where another run committed meanwhile, do it again on what that one stored."""
    for attempt in range(attempts):
        run = start()
        result = work(run)
        try:
            run.commit()
            return result
        except OutdatedRun:
            if attempt + 1 == attempts:
                raise
    raise ValueError("at least one attempt is needed")
