"""The finance pipeline as a sequence of Spark jobs that publish tables.

Stages, in dependency order:

1. ``organized``: ingest the extracts under control, conform what the gate published and
   apply the rule suite, parents first (a failed gate stops everything after it); the
   flagged rows are written once, in the order they come, and the clean table and the
   quarantine are its rows with ``_dq_status`` PASS and FAIL.
2. ``hub`` and ``spokes``: master data, quote, policy, fee and claim facts.
3. ``ledger``: the base ledger partitioned by posting month, both trial balances, the
   period calendar and the ceded reinsurance summary.
4. ``late``: late claim batches in booking order. Each batch writes everything it derives
   into a fresh attempt folder and becomes visible only when its number in the commit log is
   taken, last. Readers resolve the current state from committed batches, so a crash
   mid-batch leaves nothing half-applied and a replay of a committed batch posts nothing. A
   number can be taken once, so of two writers on one state folder the slower one looks again
   at what is left to post. After a number of batches, their changes are folded into one
   version, so that what a read opens does not grow with the years.

Every stage reads the tables the previous one wrote, which cuts lineage: a lost executor
recomputes at most one stage. Independent writes inside a stage are submitted from a
small thread pool so the cluster runs them side by side.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerflow.functions.joins import among
from ledgerflow.operators import controls as A
from ledgerflow.operators import late as L
from ledgerflow.operators import ledger as G
from ledgerflow.operators import products as D
from ledgerflow.operators.conform import conform
from ledgerflow.operators.quality import (
    flag_rows,
    metrics_from_counts,
    rule_counts,
    rule_metrics,
    rules_of,
)
from ledgerflow.schemas import (
    ENTITY_KEYS,
    LANDED_ENTITIES,
    RAW_SCHEMAS,
    DQ_RESULT,
    GL_DETAIL,
    LATE_ARRIVAL_LOG,
    PERIOD_CONTROL,
)
from ledgerflow.sources.raw import read_entity, stamp_lineage, with_source_file
from ledgerflow.sources.store import TableStore, checkpoint_root, new_run_id
from ledgerflow.sources.tables import align_to_schema, repeated_keys, replace_keys, union_all

COMMIT_LOG = StructType([
    StructField("batch_seq", LongType()), StructField("batch_id", StringType()),
    StructField("booking_date", DateType()), StructField("attempt", StringType()),
    StructField("lines_added", LongType()), StructField("committed_at", TimestampType()),
])

#: Versions that hold every batch up to ``batch_seq``, in the folder ``attempt``.
FOLDED_VERSIONS = StructType([StructField("batch_seq", LongType()), StructField("attempt", StringType())])

UNDATED = StructType([*RAW_SCHEMAS["late_claim"].fields, StructField("_dq_failed_rules", StringType()),
                      StructField("_dq_status", StringType())])

#: Claims whose ledger positions are kept in one folder.
POSITION_CLAIMS = 1 << 20

REFERENCE_PARENTS = {"claim": ("policy",), "fnol": ("claim",)}


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _publish_order(entity: str) -> tuple[int, int]:
    """Parents first (so children waiting on them never hold every worker), then the rest."""
    chain = ("policy", "claim", "fnol")
    return (0, chain.index(entity)) if entity in chain else (1, 0)


def month_of(d: date) -> str:
    return f"{d:%Y-%m}"


def month_before(d: date) -> str:
    return month_of(d.replace(day=1) - timedelta(days=1))


class LedgerResetRequired(RuntimeError):
    """Raised when a full ledger rebuild would rewrite closed months."""


class Pipeline:
    """One run of the pipeline over a folder of raw extracts (``<raw_dir>/<entity>.parquet``)."""

    def __init__(self, spark: SparkSession, raw_dir: str, root: str | None = None,
                 actor: str = "controller", late_root: str = "late", parallelism: int = 8,
                 landed: tuple[str, ...] = LANDED_ENTITIES, fold_after: int = 16):
        """``root`` names the state folder of an earlier run to go on with; ``landed`` are the
        entities that are ingested, late facts included. After every ``fold_after`` late batches,
        their changes are folded into one version."""
        self.spark = spark
        self.landed = landed
        self.entities = tuple(e for e in landed if e != "late_claim")
        self.raw_dir = raw_dir.rstrip("/")
        fresh = root is None
        root = root or f"{checkpoint_root(spark)}/ledgerflow/{new_run_id()}"
        self.store = TableStore(spark, root, fresh=fresh)
        self.actor = actor
        self.late_root = late_root
        self.parallelism = parallelism
        self.run_at = _now()
        self._done: set[str] = set()
        self._repeated: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self.step_times: dict[str, float] = {}
        self._commits: list | None = None
        self._folded: list | None = None
        self.fold_after = fold_after

    # -- plumbing ---------------------------------------------------------------------

    def raw(self, entity: str) -> DataFrame:
        return read_entity(self.spark, self.raw_dir, entity)

    def _parallel(self, jobs) -> None:
        jobs = list(jobs)
        if len(jobs) <= 1 or self.parallelism <= 1:
            for job in jobs:
                job()
            return
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            for f in [pool.submit(job) for job in jobs]:
                f.result()

    def _stage(self, name: str, build) -> None:
        """Runs a stage once. The store lists a stage when it is complete, so a pipeline
        reopened on the same state folder skips it, and repeats one that died midway. Late
        batches carry their own commit log and are always re-checked for new arrivals."""
        # Built stages return without the lock: worker threads of a later stage call these
        # guards while the thread that runs that stage holds it.
        if name in self._done:
            return
        with self._lock:
            if name in self._done:
                return
            if name.startswith("late"):
                build()
            elif name not in self.store.completed():
                with self.store.stage(name):
                    build()
            self._done.add(name)

    def fork(self, late_root: str) -> "Pipeline":
        """A pipeline sharing this one's base tables with a separate late-batch state."""
        other = Pipeline(self.spark, self.raw_dir, self.store.root, self.actor, late_root,
                         self.parallelism, self.landed, self.fold_after)
        # Base stages are shared (built once for both); late stages are keyed by their root.
        other.store = self.store
        other._done = self._done
        other._repeated = self._repeated
        other._lock = self._lock
        other.run_at = self.run_at
        return other

    # -- organized zone ----------------------------------------------------------------

    def gated(self, entity: str) -> DataFrame:
        """The raw table of an entity, as the control gate let it pass."""
        return self.store.read(f"raw/R1/staged/{entity}", RAW_SCHEMAS[entity])

    def repeated_keys(self, entity: str) -> DataFrame:
        """Hashes of the keys that repeat in the gated table, which never changes; found once."""
        if entity not in self._repeated:
            self._repeated[entity] = repeated_keys(self.gated(entity), ENTITY_KEYS[entity])
        return self._repeated[entity]

    def _flag_entity(self, entity: str) -> DataFrame:
        raw = self.gated(entity)
        parents = {p: self.clean(p) for p in REFERENCE_PARENTS.get(entity, ())}
        return flag_rows(conform(entity, raw, self.repeated_keys(entity)), rules_of(entity), parents, raw)

    def _publish_flagged(self, entity: str) -> DataFrame:
        """Writes one entity's flagged rows; rule counts are observed during the write, so
        the metrics need no second pass over the data."""
        obs = Observation(f"dq_{entity}")
        flagged = self._flag_entity(entity).observe(obs, *rule_counts(rules_of(entity)))
        self.store.write(f"organized/{entity}", flagged)
        return metrics_from_counts(self.spark, entity, rules_of(entity), obs.get)

    def organized(self) -> None:
        """Ingest, conform, check and publish every entity; record rule metrics as run DQ1."""
        from ledgerflow.plans.ingestion import ingest

        def build():
            ingest(self, "R1")
            # Each entity starts as soon as the parents its reference rules read are
            # published; the rest run side by side.
            with ThreadPoolExecutor(max_workers=max(self.parallelism, 1)) as pool:
                futures: dict = {}

                def publish(entity: str) -> DataFrame:
                    for parent in REFERENCE_PARENTS.get(entity, ()):
                        futures[parent].result()
                    return self._publish_flagged(entity)
                for entity in sorted(self.entities, key=_publish_order):
                    futures[entity] = pool.submit(publish, entity)
                frames = [futures[e].result() for e in self.entities]
            self.store.append_log("logs/dq_result", self._metrics_rows(union_all(frames), "DQ1"),
                                  DQ_RESULT)
        self._stage("organized", build)

    def flagged(self, entity: str) -> DataFrame:
        self.organized()
        return self.store.read(f"organized/{entity}")

    def clean_flagged(self, entity: str) -> DataFrame:
        """The clean rows with the rules they fail, none of which is HIGH."""
        return self.store.read(f"organized/{entity}").filter(F.col("_dq_status") == "PASS")

    def clean(self, entity: str) -> DataFrame:
        """The clean table: conformed rows that fail no HIGH rule."""
        return self.clean_flagged(entity).drop("_dq_failed_rules", "_dq_status")

    def quarantine(self, entity: str) -> DataFrame:
        self.organized()
        return self.store.read(f"organized/{entity}").filter(F.col("_dq_status") == "FAIL")

    def _metrics_rows(self, metrics: DataFrame, run_id: str) -> DataFrame:
        out = metrics.select(F.lit(run_id).alias("dq_run_id"), F.lit("organized").alias("layer"),
                             "*", F.lit(self.run_at).cast("timestamp").alias("checked_at"))
        return align_to_schema(out, DQ_RESULT)

    def quality_run(self, run_id: str) -> None:
        """Re-evaluates the rule suite over the raw tables and appends its metrics."""
        self.organized()
        frames = [rule_metrics(self._flag_entity(e), e, rules_of(e)) for e in self.entities]
        self.store.append_log("logs/dq_result", self._metrics_rows(union_all(frames), run_id),
                              DQ_RESULT)

    def dq_log(self) -> DataFrame:
        self.organized()
        return self.store.read("logs/dq_result", DQ_RESULT)

    # -- hub and spokes ----------------------------------------------------------------

    def hub(self) -> None:
        def build():
            self.organized()
            party = self.clean("party")
            self._parallel([
                lambda: self.store.write("hub/dim_party", D.dim_party(party)),
                lambda: self.store.write("hub/kyc_profile", D.kyc_profile(party)),
                lambda: self.store.write("hub/dim_producer", D.dim_producer(self.clean("producer"))),
            ])
        self._stage("hub", build)

    def spokes(self) -> None:
        def build():
            self.organized()
            party, producer = self.clean("party"), self.clean("producer")

            def policy_side():
                self.store.write("spoke/fact_policy",
                                 D.fact_policy(self.clean("policy"), party, producer))
                fact_pol = self.store.read("spoke/fact_policy")
                self.store.write("spoke/fact_policy_fee",
                                 D.fact_policy_fee(self.clean("policy_fee"), fact_pol))
                self.store.write("spoke/collected_premium",
                                 D.collected_premium(self.clean("billing_transaction")))
                self.store.write("spoke/premium_summary", D.premium_summary(
                    fact_pol, self.store.read("spoke/collected_premium")))

            def claim_side():
                self.store.write("spoke/fact_claim", D.fact_claim(
                    self.clean("claim"), self.clean("fnol"), party))
                self.store.write("spoke/fraud_triage",
                                 D.fraud_triage(self.store.read("spoke/fact_claim")))

            def quote_side():
                self.store.write("spoke/fact_quote", D.fact_quote(self.clean("quote"), party))
                self.store.write("spoke/risk_appetite",
                                 D.risk_appetite_summary(self.store.read("spoke/fact_quote")))

            self._parallel([policy_side, claim_side, quote_side])
        self._stage("spokes", build)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    # -- ledger ------------------------------------------------------------------------

    def rebuild(self, reset: bool = False) -> "Pipeline":
        """A full rebuild of the ledger from the raw extracts, as a new state folder.

        Refused while this state holds committed late batches, whose closed months must not
        be reposted, unless ``reset`` is given. The existing state is left untouched.
        """
        if self.commits() and not reset:
            raise LedgerResetRequired(
                "late batches closed months in this state; pass reset=True to rebuild")
        return Pipeline(self.spark, self.raw_dir, actor=self.actor, parallelism=self.parallelism,
                        landed=self.landed, fold_after=self.fold_after)

    def ledger(self) -> None:
        """Posts the base load, builds both balances, registers periods, summarises cessions."""
        def build():
            self.spokes()
            gl = G.gl_detail(self.table("spoke/fact_policy"), self.table("spoke/fact_policy_fee"),
                             self.table("spoke/fact_claim"), posted_at=self.run_at, by_month=True)
            # Few files per month; months with very many lines are split over several tasks.
            self.store.write("ledger/base", gl, ["posting_period"])
            base = self.base_gl()
            empty_cal = self.spark.createDataFrame([], PERIOD_CONTROL)
            self._parallel([
                lambda: self.store.write("ledger/trial_balance", G.trial_balance(base)),
                lambda: self.store.write("ledger/trial_balance_by_origin",
                                         G.trial_balance_by_origin(base)),
                lambda: self.store.write("ledger/period_control", G.register_periods(
                    empty_cal, base.select("posting_period"))),
                lambda: self.store.write("ledger/reinsurance_ceded",
                                         G.reinsurance_ceded(self.clean("reinsurance_contract"))),
                lambda: self.store.write("ledger/claim_positions",
                                         self._dealt_positions(L.base_positions(base)),
                                         ["folders", "folder"]),
            ])
        self._stage("ledger", build)

    def base_gl(self) -> DataFrame:
        return self.store.read("ledger/base", GL_DETAIL)

    # -- late batches ------------------------------------------------------------------

    def booking_dates(self) -> list[date]:
        """Distinct booking dates of the late facts, oldest first (one per batch)."""
        rows = self.raw("late_claim").select(L.delivery_day().alias("d")).distinct().orderBy("d").collect()
        return [r[0] for r in rows if r[0] is not None]

    def commits(self) -> list:
        """Committed late batches, in order; the commit log is one row per batch.

        Read once per pipeline object, and again before each batch it applies.
        """
        if self._commits is None:
            rows = self.store.published(f"{self.late_root}/commits", COMMIT_LOG).collect()
            self._commits = sorted(rows, key=lambda r: r["batch_seq"])
        return list(self._commits)

    def _look_again(self) -> None:
        """Forgets what other writers may have changed since."""
        self._commits = self._folded = None

    def _version(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The table as of the last folding, or None if no batches were folded yet."""
        last = self._last_folding()
        return self.store.read(f"{last['attempt']}/{table}", schema) if last else None

    def _last_folding(self):
        if self._folded is None:
            rows = self.store.published(f"{self.late_root}/folded", FOLDED_VERSIONS).collect()
            # A folding of batches that were committed after this object looked is not for it.
            self._folded = [r for r in rows if r["batch_seq"] <= len(self.commits())]
        return max(self._folded, key=lambda r: r["batch_seq"], default=None)

    def _unfolded(self) -> list:
        """The batches committed since the last folding."""
        last = self._last_folding()
        return [c for c in self.commits() if last is None or c["batch_seq"] > last["batch_seq"]]

    def fold_batches(self) -> bool:
        """Folds all late batches into one version of claims, claim fact, triage and claim positions,
        and their journals and log into one folder each. Base ledger lines never change and are
        not copied. Returns False if no batch came since the last time.

        Readers go on with the earlier version until the new one is complete.
        """
        self.ledger()
        unfolded = self._unfolded()
        if not unfolded:
            return False
        seq = unfolded[-1]["batch_seq"]
        folder = f"{self.late_root}/versions/{seq:06d}/{new_run_id('attempt')}"
        self._parallel([
            lambda: self.store.write_at(f"{folder}/claims", self.current_claims()),
            lambda: self.store.write_at(f"{folder}/fact_claim", self.current_fact_claim()),
            lambda: self.store.write_at(f"{folder}/fraud_triage", self.current_triage()),
            lambda: self.store.write_at(f"{folder}/claim_positions", self._dealt_positions(
                self.claim_positions()), ["folders", "folder"]),
            lambda: self.store.write_at(f"{folder}/log", self.late_log()),
            lambda: self.store.write_at(f"{folder}/journals", self.journals().hint(
                "rebalance", "posting_period"), ["posting_period"]),
        ])
        version = self.spark.createDataFrame([(seq, folder)], FOLDED_VERSIONS)
        self.store.publish_once(f"{self.late_root}/folded/{seq:06d}", version)
        self._folded = None
        return True

    def _dealt_positions(self, lines: DataFrame) -> DataFrame:
        """Condensed claim lines with the folder of their claim, so that a batch reads only the
        folders of its claims."""
        folders = max(1, round(self.clean("claim").count() / POSITION_CLAIMS))
        return lines.withColumns({"folders": F.lit(folders), "folder": F.pmod(
            F.xxhash64("source_ref"), F.lit(folders)).cast("int")})

    def claim_positions(self, keys: DataFrame | None = None) -> DataFrame:
        """What the ledger holds per claim, account and origin month, as condensed ledger lines: the
        positions kept since the base load or last folding, and the journals posted since. ``keys``
        (claim_id) narrows them to some claims."""
        kept = self._version("claim_positions")
        if kept is None:
            kept = self.store.read("ledger/claim_positions")
        journals = [self.store.read(f"{c['attempt']}/journals", GL_DETAIL) for c in self._unfolded()]
        if keys is not None:
            first = kept.select("folders").first()
            if first is not None and first[0] > 1:  # one number for each of the batch's folders
                folder = F.pmod(F.xxhash64("claim_id"), F.lit(first[0])).cast("int")
                kept = kept.filter(F.col("folder").isin(
                    [r[0] for r in keys.select(folder).distinct().collect()]))
        kept = kept.drop("folders", "folder")
        lines = union_all([kept, *(j.select(*kept.columns) for j in journals)])
        if keys is not None:
            lines = L.claim_lines(lines, keys)
        return L.condensed_lines(lines) if journals else lines

    def undated(self) -> DataFrame:
        """Late facts without a delivery date. They belong to no batch and stay in quarantine."""
        return self.store.published(f"{self.late_root}/undated-*", UNDATED)

    def quarantine_undated(self, facts: DataFrame) -> None:
        """Records the facts that lack a delivery date, each once however often it is delivered."""
        rows = align_to_schema(L.undated_facts(facts), UNDATED).distinct()
        known = self.undated()
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in UNDATED.names])
        new = rows.join(known, same, "left_anti")
        if not new.isEmpty():
            self.store.write_at(f"{self.late_root}/{new_run_id('undated')}", new)

    def _from_commits(self, table: str, schema: StructType | None = None) -> list[DataFrame]:
        """A table of every batch since the last folding, with the batch's number."""
        out = []
        for c in self._unfolded():
            df = self.store.read(f"{c['attempt']}/{table}", schema) if schema else \
                self.store.read(f"{c['attempt']}/{table}")
            out.append(df.withColumn("_batch_seq", F.lit(c["batch_seq"]).cast("bigint"))
                       if "_batch_seq" not in df.columns else df)
        return out

    def _latest_version(self, table: str, base: str, schema: StructType | None = None) -> DataFrame:
        commits = self.commits()
        if commits:
            return self.store.read(f"{commits[-1]['attempt']}/{table}", schema)
        return self.store.read(base, schema)

    def current_gl(self) -> DataFrame:
        """The ledger: base lines plus the journals of every committed batch."""
        self.ledger()
        return union_all([self.base_gl(), self.journals()])

    def journals(self) -> DataFrame:
        """The journals of every committed late batch."""
        folded = self._version("journals", GL_DETAIL)
        return union_all([self.spark.createDataFrame([], GL_DETAIL) if folded is None else folded]
                         + self._from_commits("journals", GL_DETAIL)).select(*GL_DETAIL.fieldNames())

    def current_tb(self) -> DataFrame:
        self.ledger()
        return self._latest_version("trial_balance", "ledger/trial_balance")

    def current_tbo(self) -> DataFrame:
        self.ledger()
        return self._latest_version("trial_balance_by_origin", "ledger/trial_balance_by_origin")

    def current_calendar(self) -> DataFrame:
        self.ledger()
        return self._latest_version("period_control", "ledger/period_control", PERIOD_CONTROL)

    def _merge_on_read(self, base: DataFrame, table: str, key: str = "claim_id") -> DataFrame:
        """Base rows overlaid with the latest committed change per key."""
        changes = self._from_commits(table)
        if not changes:
            return base
        latest = union_all(changes)
        newest = latest.groupBy(key).agg(F.max("_batch_seq").alias("_last"))
        latest = latest.join(newest, key).filter(F.col("_batch_seq") == F.col("_last"))
        return replace_keys(base, union_all(changes), latest, [key])

    def current_claims(self) -> DataFrame:
        """Clean claims after every committed batch, with late-arrival stamps."""
        self.ledger()
        base = self._version("claims")
        if base is None:
            base = self.clean("claim").withColumns({
                "_late_arrival": F.lit(False), "_booking_date": F.lit(None).cast("date")})
        return self._merge_on_read(base, "claim_changes")

    def current_fact_claim(self) -> DataFrame:
        self.ledger()
        base = self._version("fact_claim")
        return self._merge_on_read(self.table("spoke/fact_claim") if base is None else base, "fact_changes")

    def current_triage(self) -> DataFrame:
        """Triage after every batch: a touched claim appears only if its newest fact
        still qualifies."""
        self.ledger()
        base = self._version("fraud_triage")
        if base is None:
            base = self.table("spoke/fraud_triage")
        touched = self._from_commits("claim_changes")
        if not touched:
            return base
        last = union_all([t.select("claim_id", "_batch_seq") for t in touched]) \
            .groupBy("claim_id").agg(F.max("_batch_seq").alias("_batch_seq"))
        rows = union_all(self._from_commits("triage_changes"))
        current = rows.join(last, ["claim_id", "_batch_seq"], "left_semi")
        return replace_keys(base, union_all(touched), current, ["claim_id"])

    def late_log(self) -> DataFrame:
        """The late-arrival log of every committed batch (however it was applied)."""
        self.ledger()
        folded = self._version("log", LATE_ARRIVAL_LOG)
        return union_all([self.spark.createDataFrame([], LATE_ARRIVAL_LOG) if folded is None else folded]
                         + self._from_commits("log", LATE_ARRIVAL_LOG)).select(*LATE_ARRIVAL_LOG.fieldNames())

    def batch_table(self, seq: int, table: str) -> DataFrame:
        """An artifact of committed batch ``seq`` (required, booked, routed, journals, ...)."""
        self.late()
        for c in self.commits():
            if c["batch_seq"] == seq:
                return self.store.read(f"{c['attempt']}/{table}")
        raise KeyError(f"batch {seq} is not committed")

    def late(self) -> None:
        """Applies every late batch in booking order; committed batches are skipped."""
        def build():
            self.ledger()
            for booking in self.booking_dates():
                self.apply_late_batch(booking)
            self.quarantine_undated(self.raw("late_claim"))
        self._stage(f"late:{self.late_root}", build)

    def apply_late_batch(self, booking: date, rows: DataFrame | None = None) -> bool:
        """Applies the late facts of one booking date; returns False when there is nothing new.

        ``rows`` defaults to the raw late facts whose ``extract_ts`` falls on ``booking``.
        Rows equal to ones already applied for this booking date are a replay and post
        nothing; new rows (a delivery split over several files, or a straggler) are applied
        as a follow-up batch ``<yyyyMMdd>_LATE_<n>``, so no late fact is dropped. The
        batch's raw table names the source file of every row.

        If another writer commits a batch meanwhile, this one starts over from the new state.
        """
        self.ledger()
        while True:
            self._look_again()
            commit = self._write_batch(booking, rows)
            if commit is None:
                return False
            name = f"{self.late_root}/commits/{commit.first()['batch_seq']:06d}"
            if self.store.publish_once(name, commit):
                self._look_again()
                if len(self._unfolded()) >= self.fold_after:
                    self.fold_batches()
                return True

    def _write_batch(self, booking: date, rows: DataFrame | None) -> DataFrame | None:
        """Writes everything that a batch derives; returns the row that commits it, or None when
        there is nothing new."""
        base_id = L.batch_id_for(booking)
        commits = self.commits()
        same_day = [c for c in commits if c["booking_date"] == booking]
        if rows is None:
            rows = with_source_file(self.raw("late_claim")).filter(L.delivery_day() == F.lit(booking))
        elif "_source_file" not in rows.columns:
            rows = rows.withColumn("_source_file", F.lit(None).cast("string"))
        if same_day:
            # Rows already applied for this booking date (equal in every column, NULLs
            # included) are a replay, whatever file they came from; only new ones remain.
            cols = RAW_SCHEMAS["late_claim"].fieldNames()
            prior = union_all([self.store.read(f"{c['attempt']}/raw").select(*cols)
                               for c in same_day])
            same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(prior[c]) for c in cols])
            rows = rows.join(prior, same, "left_anti")
        if rows.isEmpty():
            return None
        batch_id = base_id if not same_day else f"{base_id}_{len(same_day) + 1}"
        # Facts that arrive after a later booking date was applied are booked in the
        # current booking period: their own month may already be closed.
        latest = max((c["booking_date"] for c in commits), default=booking)
        requested, booking = booking, max(booking, latest)
        seq = len(commits) + 1
        attempt = f"{self.late_root}/batches/{seq:04d}-{batch_id}/{new_run_id('attempt')}"
        at = _now()

        def w(name: str, df: DataFrame, part: list[str] | None = None) -> None:
            t = _now()
            self.store.write_at(f"{attempt}/{name}", df, part)
            self.step_times[name] = (_now() - t).total_seconds()

        def r(name: str) -> DataFrame:
            return self.store.read(f"{attempt}/{name}")

        # Land the batch with lineage; a replay writes a new attempt, never a second copy.
        w("raw", stamp_lineage(rows, batch_id, f"LATE-{batch_id}"))
        w("balance", A.balance(A.profile_pairs({"late_claim": rows}, {"late_claim": r("raw")})))
        A.control_gate(r("balance"))

        claims_before = self.current_claims()
        gl_before = self.current_gl()
        facts_in = r("raw").drop("_ingested_at", "_bronze_batch", "_source_file", "_abc_run_id")
        w("superseded", L.superseded_facts(facts_in, claims_before))
        overtaken = r("superseded").select("claim_id", "extract_ts").distinct()
        w("screened", L.screen_late_claims(
            facts_in.join(overtaken, ["claim_id", "extract_ts"], "left_anti")
            .select(*facts_in.columns), self.clean("policy")), ["_dq_status"])
        screened = r("screened")
        clean_rows = screened.filter(F.col("_dq_status") == "PASS").drop(
            "_dq_failed_rules", "_dq_status")
        self._parallel([
            lambda: w("classified", L.classify_late_facts(r("raw"), claims_before)),
            lambda: w("claim_changes", L.merge_rows(clean_rows, booking)),
        ])
        changes = r("claim_changes")
        keys = changes.select("claim_id")
        # What the ledger holds of the affected claims comes from the positions, not from its lines.
        w("claim_lines", self.claim_positions(keys))
        lines = r("claim_lines")
        # Notices and parties are narrowed to the affected claims before the fact is rebuilt.
        notices = among(self.clean("fnol"), keys, "claim_id")
        insureds = among(self.clean("party"), changes, "party_id")
        w("fact_changes", D.fact_claim(changes, notices, insureds))
        facts = r("fact_changes")
        calendar = G.register_periods(
            self.current_calendar(),
            L.required_postings(facts).select(F.col("origin_period").alias("posting_period"))
            .unionByName(self.spark.createDataFrame([(month_of(booking),)], "posting_period string")))
        self._parallel([
            lambda: w("triage_changes", D.fraud_triage(facts)),
            lambda: w("required", L.required_postings(facts)),
            lambda: w("booked", L.booked_positions(lines, keys)),
            lambda: w("period_control", G.close_periods(
                calendar, month_before(booking), month_of(booking), self.actor, at)),
        ])
        routed = L.route_journals(L.delta_journals(r("required"), r("booked")),
                                  r("period_control"), booking)
        w("routed", routed)
        attrs = L.journal_attributes(lines, changes, keys)
        # Journals are written before any balance is touched; every later step reads them.
        # Their line count is observed during the write.
        posted = Observation(f"journals_{seq}")
        w("journals", L.post_journals(self.journals(), r("routed"), attrs, batch_id, seq, booking, at)
          .observe(posted, F.count(F.lit(1)).alias("lines")), ["posting_period"])
        journals = self.store.read(f"{attempt}/journals", GL_DETAIL)
        gl_after = gl_before.unionByName(journals)
        tb_before = self.current_tb()
        self._parallel([
            lambda: w("trial_balance", L.refresh_trial_balance(tb_before, gl_after, journals)),
            lambda: w("trial_balance_by_origin", L.refresh_origin_balance(
                self.current_tbo(), journals)),
            lambda: w("log", L.late_arrival_log(
                r("routed"), L.required_postings(facts), r("classified"), batch_id, booking, at)),
        ])
        w("closed_check", L.closed_period_check(tb_before, r("trial_balance"), r("period_control")))
        check = r("closed_check").collect()[0]
        if not check["unchanged"]:
            raise L.ClosedPeriodChanged(f"{batch_id} would change closed months; not committed")
        lines_added = int(posted.get.get("lines", 0) or 0)
        return self.spark.createDataFrame(
            [(seq, batch_id, requested, attempt, lines_added, _now())], COMMIT_LOG)
