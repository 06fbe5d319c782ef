"""Build stages into a lake in dependency order, skipping those that are up to date."""

import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from recolake import __version__
from recolake.limits import OVERLAP_BYTES
from recolake.session import brief_shuffles, run_concurrently
from recolake.settings import Settings
from recolake.sources.csv_files import Layout
from recolake.sources.lake import Lake
from recolake.sources.landing import Landing, copy_files
from recolake.sources.raw import SCHEMAS, SOURCE_TABLES, RawTables
from recolake.sources.scratch import (
    Written,
    brief_scratch,
    new_scratch_path,
    materialize,
    get_scratch_folder,
)
from recolake.sources.tables import Table, Version

log = logging.getLogger(__name__)

LAKE_SETTING = "spark.recolake.lake"

_ABSENT = "absent"


@dataclass(frozen=True)
class Arrivals:
    """A stage dependency on a lake table of rows that arrived after the inputs.

    A stage reads the whole table on every build. Only a new `taken` mark invalidates the stage, so
    rows that a merge or stream has also upserted into the stage's table do not trigger a rebuild.
    """

    name: str


@dataclass(frozen=True)
class Stage:
    """A persisted table, named after the function that computes its rows.

    The function receives the target table, one DataFrame per dependency in `needs` (other stages,
    `Arrivals`, or input table names), and the `Settings` fields in `uses` as keyword arguments.
    A missing dependency is passed as None, unless it is one of the three required source tables.
    """

    draft: Callable[..., Written]
    needs: tuple["Need", ...]
    uses: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.draft.__name__


class Stamp(NamedTuple):
    """Identifies the content of a stage or input table for the duration of one run."""

    identity: str
    # For an up-to-date stage: the version pinned for this run, even if a stream commits newer ones.
    version: Version | None = None
    # For a stage that needs building: the metadata to commit with its table.
    marks: dict[str, str] = {}


Need = Stage | Arrivals | str
Fingerprints = dict[Need, Stamp]


def stage(*dependencies: Need, uses: Iterable[str] = ()) -> Callable[[Callable], Stage]:
    """Declare a function as a `Stage`."""
    return lambda func: Stage(func, dependencies, tuple(uses))


def topological_sort(targets: Iterable[Need]) -> list[Need]:
    """Return the targets and their transitive dependencies, dependencies first."""
    ordered = {}
    for node in targets:
        dependencies = node.needs if isinstance(node, Stage) else ()
        ordered |= dict.fromkeys([*topological_sort(dependencies), node])
    return list(ordered)


class Workspace:
    """A folder of input tables and the lake that is built from it.

    Each persisted table records a digest of its inputs and settings. A stage is built only if its
    table is missing or that digest has changed, so an interrupted run resumes where it stopped.

    If no lake is passed, the one configured in `spark.recolake.lake` is used. The fallback is a
    scratch lake shared by all workspaces in this process that have the same input folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake: Lake | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.settings = settings or Settings.of(spark)
        self.lake = lake or Lake(
            spark, spark.conf.get(LAKE_SETTING, None) or self._scratch_root()
        )

    def read(self, target: Stage) -> DataFrame:
        """Read a stage's table, building it first if it is missing or stale."""
        return self.read_all(target)[0]

    def read_all(self, *targets: Stage) -> list[DataFrame]:
        """Bring several stages up to date in one build and read their tables."""
        self.build(targets)
        return [self.lake[target.name].read() for target in targets]

    def rebuild(self, *targets: Stage) -> DataFrame:
        """Build the stages even if they are up to date, and read the last one."""
        self.build(targets, redo=targets)
        return self.lake[targets[-1].name].read()

    def branch(self, *targets: Stage) -> "Workspace":
        """Return a sandbox with the same inputs and a scratch lake containing only these stages."""
        self.build(targets)
        lake = self.lake.branch(*(target.name for target in targets))
        return Workspace(self.spark, self.raw.folder.uri, lake, self.settings)

    def side_lake(self, job_name: str, *targets: Stage) -> Lake:
        """Return a lake for a long-running job on the current inputs, seeded with these stages.

        It is stored under the session's configured lake, so the job can resume after a restart.
        If no lake is configured, a new scratch lake is used.
        """
        self.build(targets)
        root = self.spark.conf.get(LAKE_SETTING, None)
        if root:
            input_digest = self.fingerprint(
                *(name for name in SCHEMAS if name in self.raw)
            )
            root = f"{root}/side/{job_name}-{input_digest}"
        return self.lake.branch(*(target.name for target in targets), root=root)

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes with the content of these input tables."""
        return _compute_digest([self._origin(name) for name in names])

    def delivered_records(self, layout: Layout) -> DataFrame:
        """Land the delivered files of one layout in a scratch folder and read their raw records."""
        landing = Landing(new_scratch_path(self.spark, "landing"))
        landing.land(self.raw["csv_files"], [layout])
        return landing.records(layout)

    def land_inputs(self) -> None:
        """Copy ratings, links and catalog into the lake unchanged. Stages then read the copies.

        CSV files are copied byte for byte, and their landing table is a manifest of the copies.
        """

        def land_table(name: str) -> None:
            table = self.lake[f"landing_{name}"]
            source_fingerprint = self._origin(name)
            with table.writer_lock:
                if self._landed(name, source_fingerprint):
                    return
                if self.raw.is_csv(name):
                    folder = f"files-{uuid.uuid4().hex}"
                    destination = table.location / folder / f"{name}.csv"
                    manifest_df = copy_files(self.raw.location(name), destination)
                    table.overwrite(
                        table.draft(manifest_df),
                        origin=source_fingerprint,
                        files=folder,
                    )
                else:
                    table.overwrite(
                        table.draft(self.raw[name]), origin=source_fingerprint
                    )

        run_concurrently(self.spark, land_table, SOURCE_TABLES)

    def build(
        self, targets: Iterable[Stage], redo: Collection[Stage] = ()
    ) -> list[str]:
        """Bring the stages up to date and return the names of those that had to be built.

        On small inputs, stages start as soon as their dependencies finish. On large inputs they run
        sequentially, to limit the disk space used by shuffle and scratch files. If a stage fails,
        its downstream stages are skipped, the others finish, and the error is then raised.
        """
        nodes = topological_sort(targets)
        fingerprints: Fingerprints = {}
        futures: dict[Stage, Future] = {}
        with ThreadPoolExecutor(self._stages_at_once(nodes)) as pool:
            for node in nodes:
                if not isinstance(node, Stage):
                    is_input = isinstance(node, str)
                    fingerprints[node] = Stamp(
                        self._origin(node) if is_input else self._taken(node)
                    )
                    continue
                upstream_ids = [fingerprints[dep].identity for dep in node.needs]
                build_digest = _compute_digest(upstream_ids, self._settings_for(node))
                if node not in redo and (version := self._built_by(node, build_digest)):
                    # An upsert since the build sets a revision, invalidating downstream stages.
                    fingerprints[node] = Stamp(
                        version.marks.get("revision", build_digest), version
                    )
                else:
                    fingerprints[node] = self._new_stamp(node, build_digest)
                    upstream = [futures[dep] for dep in node.needs if dep in futures]
                    build_fn = inheritable_thread_target(self.spark)(self._build_one)
                    futures[node] = pool.submit(
                        build_fn, node, fingerprints, upstream, node in redo
                    )
        return [future.result() for future in futures.values()]

    def _stages_at_once(self, nodes: list[Need]) -> int:
        input_names = (
            node for node in nodes if isinstance(node, str) and node in self.raw
        )
        input_bytes = sum(self.raw.location(name).size() for name in input_names)
        return 1 if input_bytes > OVERLAP_BYTES.of(self.spark) else max(1, len(nodes))

    def _new_stamp(self, node: Stage, build_digest: str) -> Stamp:
        """Fingerprint a new build. Late arrivals distinguish builds that have the same digest."""
        late_tables = (dep.name for dep in node.needs if isinstance(dep, Arrivals))
        late_folders = [
            version.folders
            for name in late_tables
            if (version := self.lake[name].latest())
        ]
        if not late_folders:
            return Stamp(build_digest, marks={"recipe": build_digest})
        revision = _compute_digest(build_digest, late_folders)
        return Stamp(revision, marks={"recipe": build_digest, "revision": revision})

    def _build_one(
        self,
        node: Stage,
        fingerprints: Fingerprints,
        upstream: list[Future],
        redo: bool,
    ) -> str:
        for future in upstream:
            future.result()
        table = self.lake[node.name]
        with table.writer_lock:
            # Another thread may have built it in the meantime.
            if redo or not self._built_by(node, fingerprints[node].marks["recipe"]):
                self._store(node, table, fingerprints)
        return node.name

    def _store(self, node: Stage, table: Table, fingerprints: Fingerprints) -> None:
        start_time = time.monotonic()
        base_version = table.latest()
        # The draft is written to the table's folder, so its scratch files can be deleted on exit.
        with brief_scratch(self.spark), brief_shuffles(self.spark):
            input_dfs = [self._frame(dep, fingerprints[dep]) for dep in node.needs]
            draft = node.draft(table, *input_dfs, **self._settings_for(node))
        table.overwrite(draft, base_version, **fingerprints[node].marks)
        log.info(
            "Built %s in %.1f s: %s",
            node.name,
            time.monotonic() - start_time,
            draft.metrics,
        )

    def _built_by(self, node: Stage, build_digest: str) -> Version | None:
        """Return the stage's latest version if it was built with this digest, otherwise None."""
        version = self.lake[node.name].latest()
        return (
            version if version and version.marks.get("recipe") == build_digest else None
        )

    def _frame(self, dep: Need, fingerprint: Stamp) -> DataFrame | None:
        if isinstance(dep, Stage):
            return self.lake[dep.name].read(fingerprint.version)
        if isinstance(dep, Arrivals):
            return self.lake[dep.name].latest() and self.lake[dep.name].read()
        if fingerprint.identity == _ABSENT:
            return None
        table = self.lake[f"landing_{dep}"]
        landed_version = self._landed(dep, fingerprint.identity)
        if landed_version and "files" not in landed_version.marks:
            return table.read(landed_version)
        landed_dir = landed_version and table.location / landed_version.marks["files"]
        raw = RawTables(self.spark, landed_dir.uri) if landed_dir else self.raw
        # Stages scan an input several times, so materialize CSV to parse it only once.
        return materialize(raw[dep]) if raw.is_csv(dep) else raw[dep]

    def _landed(self, name: str, source_fingerprint: str) -> Version | None:
        version = self.lake[f"landing_{name}"].latest()
        return (
            version
            if version and version.marks["origin"] == source_fingerprint
            else None
        )

    def _origin(self, name: str) -> str:
        """Return the fingerprint of an input table's current content."""
        if name in self.raw:
            return self.raw.location(name).fingerprint()
        if landed_version := self.lake[f"landing_{name}"].latest():
            log.warning("The input %s is missing; its last landed copy is used.", name)
            return landed_version.marks["origin"]
        if name in SOURCE_TABLES:
            self.raw.require(name)
        return _ABSENT

    def _taken(self, late_arrivals: Arrivals) -> str:
        version = self.lake[late_arrivals.name].latest()
        return version.marks.get("taken", _ABSENT) if version else _ABSENT

    def _settings_for(self, node: Stage) -> dict:
        return {field: getattr(self.settings, field) for field in node.uses}

    def _scratch_root(self) -> str:
        return f"{get_scratch_folder(self.spark).uri}/lake-{_compute_digest(self.raw.folder.uri)}"


def _compute_digest(*parts) -> str:
    return hashlib.sha256(repr([__version__, *parts]).encode()).hexdigest()[:32]
