"""A file-based registry of model runs and releases."""

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spate.functions.times import utc_now
from spate.sources.filesystem import FileSystem

Scores = dict[str, float | None]


@dataclass(frozen=True)
class Run:
    """A training run with its parameters and held-out scores."""

    run_id: str
    task: str
    finished_at: str
    parameters: dict[str, str]
    scores: Scores


@dataclass(frozen=True)
class Release:
    """A run promoted to serve a task. Each task's releases are numbered from 1."""

    number: int
    run_id: str
    released_at: str


class ModelRegistry:
    """Stores models with one metadata record per run and release. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark)
        self._loaded: dict[str, PipelineModel] = {}

    def track(
        self,
        task: str,
        model: PipelineModel,
        parameters: Mapping[str, object],
        evaluate: Callable[[PipelineModel], Scores],
    ) -> Run:
        """Save a model and record its run. Evaluation uses the reloaded model, since that is what would be served."""
        run_id = uuid.uuid4().hex
        model.write().session(self.spark).save(f"{self.root}/models/{run_id}")
        scores = evaluate(self.model(run_id))
        run = Run(
            run_id,
            task,
            utc_now().isoformat(),
            {name: str(value) for name, value in parameters.items()},
            scores,
        )
        self._files.publish_text(
            f"{self.root}/runs/{run_id}.json", json.dumps(asdict(run))
        )
        return run

    def model(self, run_id: str) -> PipelineModel:
        """Load and cache a run's saved model."""
        if run_id not in self._loaded:
            self._loaded[run_id] = (
                PipelineModel.read()
                .session(self.spark)
                .load(f"{self.root}/models/{run_id}")
            )
        return self._loaded[run_id]

    def runs(self) -> DataFrame:
        """Return all recorded runs for comparison."""
        schema = (
            "run_id string, task string, finished_at timestamp_ntz, parameters map<string,string>, "
            "scores map<string,double>"
        )
        return self.spark.read.schema(schema).json(f"{self.root}/runs")

    def release(self, run: Run) -> Release:
        """Promote a run to serve its task. To roll back, release an older run again."""
        release = Release(
            self._release_count(run.task) + 1, run.run_id, utc_now().isoformat()
        )
        self._files.publish_text(
            self._release_file(run.task, release.number), json.dumps(asdict(release))
        )
        return release

    def current_release(self, task: str) -> Release | None:
        """Return the task's latest release, or None if it has none."""
        number = self._release_count(task)
        return (
            Release(
                **json.loads(self._files.read_text(self._release_file(task, number)))
            )
            if number
            else None
        )

    def _release_file(self, task: str, number: int) -> str:
        return f"{self.root}/releases/{task}/{number:06d}.json"

    def _release_count(self, task: str) -> int:
        return next(
            number
            for number in count()
            if not self._files.exists(self._release_file(task, number + 1))
        )
