"""The landing zone, where fetches write the feed's responses and loads read them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from idlewatt import schemas
from idlewatt.operators.joins import lookup_join
from idlewatt.plans.feed.pages import (
    LandedFeed,
    is_page_successful,
    parse_responses,
    get_response_metadata,
)
from idlewatt.plans.feed.rules import DEFAULT_RULES, RecordRules
from idlewatt.sources.feed import PAGE_KEY
from idlewatt.sources.tables import empty_table, read_landing_stream, read_table
from idlewatt.sources.versioned import Part, VersionedFolder

_ANSWERS = "answers"
_RECORDS = "records"
_RUNS = "runs"
_RETIRED = "retired"


class LandingZone:
    """Stores each run's settings, its raw responses, and the records parsed from them.

    Each wave of responses is committed atomically, and its bodies are parsed only once, on write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._version = self._folder.latest()

    @property
    def exists(self) -> bool:
        """Whether a fetch has been started in this landing zone."""
        return _RUNS in self._version.tables

    def runs(self) -> DataFrame:
        """Read the runs with their original settings."""
        return self._read(_RUNS, empty_table(self._spark, schemas.RUN_SCHEMA))

    def answers(self) -> DataFrame:
        """Read all landed responses, including failed attempts."""
        return self._read(_ANSWERS, empty_table(self._spark, schemas.RESPONSE_SCHEMA))

    def answer_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream all staged responses, including those from interrupted, uncommitted waves."""
        path_glob = self._folder.staged_pattern(_ANSWERS)
        return read_landing_stream(
            self._spark, path_glob, schemas.RESPONSE_SCHEMA, max_files_per_batch
        )

    def feed(
        self, runs: DataFrame | None = None, rules: RecordRules = DEFAULT_RULES
    ) -> LandedFeed:
        """Return the landed feed for the given runs, or for all runs by default."""
        runs = self.runs() if runs is None else runs
        if _RECORDS not in self._version.tables:
            return LandedFeed(self.answers(), runs, rules=rules)
        records = self._folder.read(_RECORDS, self._version)
        responses = lookup_join(
            get_response_metadata(records),
            runs.select("run_id"),
            ["run_id"],
            "left_semi",
        )
        retired_ids = self._read(_RETIRED, responses.select("fetch_id").limit(0))
        active_responses = responses.join(retired_ids, "fetch_id", "left_anti")
        return LandedFeed(active_responses, runs, rules=rules, parsed_records=records)

    def next_run_id(self) -> int:
        """Return the next unused run ID."""
        return (self.runs().agg(F.max("run_id")).first()[0] or 0) + 1

    def begin(self, runs: DataFrame) -> DataFrame:
        """Register any new runs and return all the given runs with their stored settings."""
        new_runs = runs.join(self.runs(), "run_id", "left_anti")
        if not self.exists or not new_runs.isEmpty():
            self._extend({_RUNS: self._folder.stage(_RUNS, new_runs)})
        return self.runs().join(runs, "run_id", "left_semi")

    def retire_undelivered(self, runs: DataFrame) -> None:
        """Soft-delete the responses of the runs' failed and denied pages so they can be retried."""
        feed = self.feed(runs)
        undelivered_pages = feed.outcomes().where(~is_page_successful())
        ids_to_retire = feed.answers.join(
            undelivered_pages, list(PAGE_KEY), "left_semi"
        ).select("fetch_id")
        if not ids_to_retire.isEmpty():
            self._extend({_RETIRED: self._folder.stage(_RETIRED, ids_to_retire)})

    def add(self, attempts: DataFrame) -> None:
        """Append attempts and their parsed records, assigning fetch IDs above all existing ones."""
        fetch_id = monotonically_increasing_id() + self._last_fetch_id() + 1
        responses = attempts.withColumn("fetch_id", fetch_id).to(
            schemas.RESPONSE_SCHEMA
        )
        responses_part = self._folder.stage(_ANSWERS, responses)
        records_part = self._folder.stage(
            _RECORDS, parse_responses(self._folder.read_parts([responses_part]))
        )
        self._extend({_ANSWERS: responses_part, _RECORDS: records_part})

    def _last_fetch_id(self) -> int:
        path_glob = self._folder.staged_pattern(_ANSWERS)
        if not self._folder.root.last_name(path_glob):
            return 0
        staged_responses = read_table(self._spark, path_glob, schemas.RESPONSE_SCHEMA)
        return staged_responses.agg(F.max("fetch_id")).first()[0] or 0

    def _read(self, table: str, default: DataFrame) -> DataFrame:
        table_exists = table in self._version.tables
        return self._folder.read(table, self._version) if table_exists else default

    def _extend(self, parts: dict[str, Part]) -> None:
        tables = self._version.tables
        updated_tables = {
            table: [*tables.get(table, []), part] for table, part in parts.items()
        }
        self._version = self._folder.commit(self._version, {**tables, **updated_tables})
