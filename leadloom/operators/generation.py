"""Pluggable generators that transform a DataFrame of prompts into a DataFrame of answers."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom import schemas

ANSWER_COLUMNS = ("text", "error", "answered_at")

# Preserves every row and column of the prompts and adds ``ANSWER_COLUMNS``.
Generator = Callable[[DataFrame], DataFrame]
# Generates text for one prompt row, passed as a dict. May raise.
Writer = Callable[[dict], str]

SUCCEEDED = "error IS NULL AND text IS NOT NULL"


@dataclass(frozen=True)
class Model:
    """A generator that runs inference in Python tasks, so a job can persist each answer soon after it is generated.

    ``answer`` returns the ``ANSWER_COLUMNS`` for a batch of prompts, which ``inform`` may first enrich with columns.
    ``tasks`` limits the number of concurrent batches and defaults to one per core.
    """

    answer: Callable[[pa.RecordBatch], Sequence[pa.Array]]
    tasks: int | None = None
    inform: Callable[[DataFrame], DataFrame] = lambda prompts: prompts

    @classmethod
    def of(cls, generator: Generator) -> "Model":
        """Return a ``Model`` unchanged, or wrap any other generator in one that passes its answers through."""
        if isinstance(generator, Model):
            return generator
        return cls(lambda batch: batch.select(ANSWER_COLUMNS).columns, inform=generator)

    def __call__(self, prompts: DataFrame) -> DataFrame:
        """Generate answers without persisting them. Spark may recompute the plan, so store the result before use."""
        answer_batch = self.answer
        input_columns = prompts.columns

        def answer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [*batch.select(input_columns).columns, *answer_batch(batch)],
                    names=[*input_columns, *ANSWER_COLUMNS],
                )

        num_partitions = (
            self.tasks or prompts.sparkSession.sparkContext.defaultParallelism
        )
        return (
            self.inform(prompts)
            .repartition(num_partitions, F.xxhash64(*input_columns))
            .mapInArrow(answer_partition, build_answer_schema(prompts))
        )


def build_answer_schema(prompts: DataFrame) -> StructType:
    """Return the schema of ``prompts`` with the ``ANSWER_COLUMNS`` appended."""
    return StructType(
        [*prompts.schema, *(schemas.COMPLETIONS[name] for name in ANSWER_COLUMNS)]
    )


def make_row_wise_model(
    generate_text: Writer, tasks: int | None = None, pause_seconds: float = 0.0
) -> Model:
    """Create a model that calls ``generate_text`` per row, pausing after each call. Failures are isolated per row."""

    def answer_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, errors, timestamps = [], [], []
        for row in batch.to_pylist():
            try:
                text, error = generate_text(row).encode(), None
            except Exception as exc:
                text, error = None, ascii(exc)
            texts.append(text)
            errors.append(error)
            timestamps.append(datetime.now(timezone.utc).replace(tzinfo=None))
            if pause_seconds:
                time.sleep(pause_seconds)
        return [
            pa.array(texts, pa.string()),
            pa.array(errors, pa.string()),
            pa.array(timestamps, pa.timestamp("us")),
        ]

    return Model(answer_batch, tasks)


def recorded_answers(completions: DataFrame, attempt: int = 1) -> Generator:
    """Create a generator that replays each lead's recorded ``attempt`` (1-based). Leads without one get an error."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY lead_id ORDER BY completion_id) AS number"
    )
    # Duplicates cannot change which attempt is first, so skip deduplication in that case.
    attempts = (
        completions if attempt == 1 else completions.dropDuplicates(["completion_id"])
    )
    numbered_attempts = attempts.selectExpr("*", row_number_expr)
    answers = numbered_attempts.filter(f"number = {int(attempt)}").select(
        "lead_id", *ANSWER_COLUMNS
    )

    def generate(prompts: DataFrame) -> DataFrame:
        error = F.expr("if(answered_at IS NULL, 'no recorded answer', error)")
        return prompts.join(answers, "lead_id", "left").withColumn("error", error)

    return generate
