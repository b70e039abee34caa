"""Jobs over raw rating lines: header removal, parsing, quarantine, per-file reports,
text export of ratings and slices, and the end-to-end fit from raw lines.

The lines come from the ``rating_lines`` table (one row per line of an uploaded file:
``line_id, file, line_no, value``) or, for jobs that take ``text``, from the text files at that path.
These jobs parse every line once.
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.columns import SPLIT_NAMES
from latentrec.operators import scoring
from latentrec.operators.prepare import max_user_id, nested_slices
from latentrec.operators.profile import one_row
from latentrec.plans.als import own_entities, train_als, train_each
from latentrec.plans.training import ITERATIONS, RANK, REG, SEED, grid_errors, model_predictions, with_split
from latentrec.sources import lines as L
from latentrec.sources.sinks import fresh_output_path, write_ratings, write_table
from latentrec.sources.tables import read_ratings_table, read_table

log = logging.getLogger(__name__)


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines table: line_id, file, line_no, value."""
    return read_table(spark, folder, "rating_lines").select("line_id", "file", "line_no", "value")


@contextmanager
def parsed_once(spark: SparkSession, folder: str | None, text: str | None, quarantine: str) -> Iterator[DataFrame]:
    """The valid ratings (``file, user_id, item_id, rating, ts``) of the text files at ``text``, or else of
    the ``rating_lines`` table in ``folder``. They stay cached until the caller is done. The invalid
    lines are written to ``quarantine``."""
    lines = L.read_text_lines(spark, text) if text else read_rating_lines(spark, folder)
    parsed = L.parse_ratings(lines).withColumn("value", F.when(~F.col("is_valid"), F.col("value"))).persist()
    try:
        write_table(parsed.where(~F.col("is_valid")).select(*lines.columns), quarantine)
        log.warning("invalid lines are in %s", quarantine)
        yield parsed.where("is_valid").select("file", "user_id", "item_id", "rating", "ts")
    finally:
        parsed.unpersist()


def _computed(result: DataFrame) -> DataFrame:
    """A short report, computed now, while its input is still cached."""
    return result.sparkSession.createDataFrame(result.collect(), result.schema)


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header line, unchanged."""
    return L.drop_header_lines(read_rating_lines(spark, folder)).select("line_id", "value")


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header line with a validity flag and its typed fields."""
    return L.parse_ratings(read_rating_lines(spark, folder)).select(
        "line_id", "is_valid", "user_id", "item_id", "rating", "ts"
    )


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings of every valid line, repeated lines kept."""
    return L.valid_lines(read_rating_lines(spark, folder))


def quarantine_invalid_lines(spark: SparkSession, folder: str, output: str | None = None,
                             mode: str = "errorifexists") -> DataFrame:
    """Write the non-header lines that do not parse to their own output and return them."""
    out = output or fresh_output_path(spark, "quarantine")
    write_table(L.quarantine_lines(read_rating_lines(spark, folder)), out, mode)
    return spark.read.parquet(out)


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw lines, headers and broken lines included."""
    return L.count_lines(read_rating_lines(spark, folder))


def ingest_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: lines, header lines, valid and invalid lines, CRLF or not."""
    return L.ingest_report(read_rating_lines(spark, folder))


def write_ratings_lines(spark: SparkSession, folder: str, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Write the valid ratings as headerless CR LF text and return the written lines
    (without their line ends)."""
    out = output or fresh_output_path(spark, "ratings_text")
    write_ratings(read_ratings_table(spark, folder), out, mode)
    return spark.read.option("lineSep", "\r\n").text(out).select(F.col("value").alias("line"))


def export_nested_slices(spark: SparkSession, folder: str | None, output: str | None = None, mode: str = "errorifexists",
                         quarantine: str | None = None, n_slices: int = 5, text: str | None = None) -> DataFrame:
    """Cut the valid lines into cumulative user-range slices, write one headerless CR LF
    text output per non-empty slice (``slice=i`` folders) and quarantine invalid lines.
    Returns slice, bound and rows per slice."""
    out = output or fresh_output_path(spark, "slices")
    with parsed_once(spark, folder, text, quarantine or fresh_output_path(spark, "slices_quarantine")) as valid:
        max_user = max_user_id(valid)
        sliced = nested_slices(valid, n_slices, max_user)
        write_ratings(sliced, out, mode, partition_by="slice")
        counts = sliced.groupBy("slice").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        bounds = spark.range(1, n_slices + 1).select(F.col("id").cast("int").alias("slice"))
        m = float(max_user) if max_user is not None else None
        return _computed(
            bounds.join(F.broadcast(counts), "slice", "left")
            .select(
                "slice",
                (F.lit(m).cast("double") * F.col("slice").cast("double") / F.lit(float(n_slices))).alias("bound"),
                F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            )
        )


def slice_text_files_and_fit(spark: SparkSession, text: str, rank: int = RANK, reg: float = REG, iterations: int = ITERATIONS,
                             output: str | None = None, quarantine: str | None = None, n_slices: int = 5) -> DataFrame:
    """Does training keep up as users are added? Cut the ratings text files at ``text`` into cumulative
    user-range slices, write each as text under ``output``, and train on each written slice.

    All slices are trained in one run. Returns slice, n_rows and mse (the training error) for every
    slice that has lines."""
    out = output or fresh_output_path(spark, "slices")
    sizes = export_nested_slices(spark, None, out, quarantine=quarantine, n_slices=n_slices, text=text)
    log.warning("the slices are in %s", out)
    if sizes.where("n_rows > 0").isEmpty():
        return spark.createDataFrame([], "slice int, n_rows bigint, mse double")
    rows = own_entities(L.with_parsed_fields(spark.read.option("lineSep", "\n").text(out)), "slice")
    errors = scoring.error_by(model_predictions(train_each(rows, rank, reg, iterations, SEED), rows), "slice")
    return errors.select(F.col("slice").cast("int"), "n_rows", "mse")


def fit_and_evaluate(spark: SparkSession, folder: str | None, quarantine: str | None = None, rank: int = RANK,
                     reg: float = REG, iterations: int = ITERATIONS, text: str | None = None) -> DataFrame:
    """Read raw lines, quarantine invalid ones, train a model on the valid ones and report the
    training error."""
    with parsed_once(spark, folder, text, quarantine or fresh_output_path(spark, "fit_quarantine")) as valid:
        model = train_als(valid, rank, reg, iterations, SEED)
        return _computed(scoring.error_summary(model_predictions(model, valid)))


def tune_from_text_files(spark: SparkSession, text: str, ranks: tuple[int, ...], regs: tuple[float, ...], iteration_counts: tuple[int, ...],
                         output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Train every setting of a grid on the train split of the ratings text files at ``text``, pick the
    one with the lowest validation error (ties: smaller rank, then reg, then fewer iterations),
    measure it on the test split and write its vectors to ``users`` and ``items`` under ``output``.

    The files are parsed once and all models are trained in the same passes. Errors cover lines
    whose user and item have vectors. Returns rank, reg, iterations, mse_validation, is_best, and
    mse_test for the best setting."""
    out = output or fresh_output_path(spark, "tuned_model")
    with parsed_once(spark, None, text, quarantine or fresh_output_path(spark, "tuning_quarantine")) as valid:
        split = {name: rows for name in SPLIT_NAMES for rows in [with_split(valid).where(F.col("split") == name)]}
        results, vectors = grid_errors(split["train"], split["validation"], ranks, regs, iteration_counts)
        scored = [r for r in results if r[4] is not None]
        best = min(scored, key=lambda r: (r[4], *r[:3])) if scored else None
        mse_test = None
        if best:
            rank, reg, iterations = best[:3]
            before = [r for r in ranks for _ in regs][: [(k, float(g)) for k in ranks for g in regs].index((rank, reg))]
            own = [v.select("id", F.slice("features", 1 + sum(before), rank).alias("features")) for v in vectors[iterations]]
            for name, table in zip(("users", "items"), own):
                write_table(table, os.path.join(out, name))
            log.warning("the best model's vectors are in %s", out)
            mse_test = scoring.error_summary(scoring.predict(split["test"], *own, "inner", rank=rank)).first()["mse"]
    rows = [(*r[:3], r[4], r is best, mse_test if r is best else None) for r in results]
    return spark.createDataFrame(rows, "rank int, reg double, iterations int, mse_validation double, is_best boolean, mse_test double")


def fit_each_uploaded_file(spark: SparkSession, folder: str | None, run_log: str | None = None, quarantine: str | None = None, rank: int = RANK,
                           reg: float = REG, iterations: int = ITERATIONS, text: str | None = None) -> DataFrame:
    """Train a model of its own on every ratings file and report each one's training error.

    All files are trained in one run: a user or an item of a file is an entity of its own, named by
    a 64-bit hash of file and id, and starts from the vector its id would get alone. Every run
    appends file, cores, rank, reg, iterations, n_rows, mse, seconds (of the whole run) and the time it
    ended to the table ``run_log``, which keeps the records of earlier runs."""
    started, record = time.monotonic(), run_log or fresh_output_path(spark, "run_log")
    with parsed_once(spark, folder, text, quarantine or fresh_output_path(spark, "files_quarantine")) as valid:
        rows, errors = own_entities(valid, "file"), []
        if not rows.isEmpty():
            model = train_each(rows, rank, reg, iterations, SEED)
            errors = scoring.error_by(model_predictions(model, rows), "file").select("file", "n_rows", "mse").collect()
    seconds = time.monotonic() - started
    report = spark.createDataFrame(
        [(r["file"], rank, float(reg), iterations, r["n_rows"], r["mse"], seconds) for r in errors],
        "file string, rank int, reg double, iterations int, n_rows bigint, mse double, seconds double",
    )
    write_table(report.withColumn("cores", F.lit(spark.sparkContext.defaultParallelism)).withColumn("ended", F.current_timestamp()), record, "append")
    log.warning("the run is recorded in %s", record)
    return report


def fit_and_evaluate_pairwise(spark: SparkSession, folder: str | None, quarantine: str | None = None,
                              preview_rows: int = 100, text: str | None = None) -> DataFrame:
    """The variant job: count all lines, train, log a preview of joined actual and
    predicted ratings, and report the error as a (user, item) pair join counts it."""
    n_lines = L.count_lines(L.read_text_lines(spark, text) if text else read_rating_lines(spark, folder))
    with parsed_once(spark, folder, text, quarantine or fresh_output_path(spark, "pairwise_quarantine")) as valid:
        model = train_als(valid, RANK, REG, ITERATIONS, SEED)
        scored = model_predictions(model, valid, "inner")
        for row in scoring.join_actual_predicted(scored).limit(preview_rows).collect():
            log.warning("preview %s", row)
        return _computed(one_row(n_lines, scoring.pairwise_error(scored)).select("n_lines", "n_joined", "mse"))
