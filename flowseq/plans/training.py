"""Training the attention LSTM on stored window sets, and publishing its weights.

A training set lists windows of feature rows in order.  Its contents are stored once as
blocks: the rows that a stretch of windows covers, rather than 60 rows for each window.
Every update reads one step's blocks.  Executors get the weights as a broadcast variable
and send back summed gradients, a fixed number of them whatever the data's size, so that
no window reaches the driver process.

Each finished epoch is one row of the ``epochs`` table, with weights and optimiser
state, and each published model one row of ``published``.  A row appears whole or not at
all, so a stopped run goes on after its last epoch and ends with the same weights, and a
failed publication leaves the version before it in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowseq.operators import lstm, metrics, windows
from flowseq.operators.lstm_training import Adam, Tensors, loss_gradient
from flowseq.plans.stages import dataset_keys
from flowseq.session import new_work_dir
from flowseq.sources import ledger as ledger_ops
from flowseq.sources.tables import DATASET_WINDOWS, FLOW_FEATURES, INGEST_LEDGER, START_WEIGHTS, read_table

STEP_WINDOWS = 4 * 2048
BLOCK_WINDOWS = 256
# Gradient sums that one update sends to the driver process.
GRADIENT_PARTS = 16
# Windows in one pass through the network: bounds a task's memory.
PASS_WINDOWS = 256
BUCKET_ROWS = 1024
DATASET_FOLDER = "/capture/datasets"
PUBLISHED_SHARE = 0.9

_TENSORS = "array<struct<kind: string, name: string, shape: array<int>, values: array<double>>>"
EPOCH_SCHEMA = ("dataset_id string, epoch int, train_loss double, val_f1 double, pred_classes bigint, best_epoch int, "
                f"updates bigint, tensors {_TENSORS}")
PUBLISHED_SCHEMA = f"version int, dataset_id string, epoch int, tensors {_TENSORS}"
REPORT_SCHEMA = "dataset_id string, epoch int, best_epoch int, pred_classes bigint, version int, published_f1 double"


@dataclass(frozen=True)
class Settings:
    epochs: int = 2
    rate: float = 0.001
    rate_drop: float = 0.1
    drop_every: int = 5
    patience: int = 3
    gamma: float = 2.0


@dataclass
class TrainingSet:
    """A stored window set: its blocks, number of steps and loss weight of each class."""

    blocks: DataFrame
    steps: int
    class_weights: np.ndarray


def window_blocks(rows: DataFrame, keys: DataFrame, length: int = windows.WINDOW_LENGTH) -> DataFrame:
    """The windows ``keys`` (``split, ord, source, window_id, label``) with the ``rows`` they cover.

    A block holds windows of one source that are as far apart in the set as in the source,
    up to ``BLOCK_WINDOWS`` of them: ``starts`` counts from the block's first row,
    ``labels`` go with them, and ``features`` has all rows' values in one array.
    """
    block = ["split", "chunk", "source", "shift"]
    placed = keys.select("split", (F.col("ord") / BLOCK_WINDOWS).cast("long").alias("chunk"), "source",
                         (F.col("ord") - F.col("window_id")).alias("shift"), "window_id", "label")
    spans = placed.groupBy(*block).agg(F.min("window_id").alias("first"), F.max("window_id").alias("last"),
                                       F.sort_array(F.collect_list(F.struct("window_id", "label"))).alias("windows"))
    last_row = F.col("last") + (length - 1)
    buckets = F.explode(F.sequence((F.col("first") / BUCKET_ROWS).cast("long"), (last_row / BUCKET_ROWS).cast("long"))).alias("bucket")
    near = rows.select("source", "pos", "features", (F.col("pos") / BUCKET_ROWS).cast("long").alias("bucket"))
    covered = (spans.select(*block, "first", "last", buckets).join(near, ["source", "bucket"])
               .where(F.col("pos").between(F.col("first"), last_row))
               .groupBy(*block).agg(F.sort_array(F.collect_list(F.struct("pos", "features"))).alias("rows")))
    step = (F.col("chunk") * BLOCK_WINDOWS / STEP_WINDOWS).cast("long")
    return spans.join(covered, block).select(
        "split", step.alias("step"), "chunk", "source", "first",
        F.transform("windows", lambda w: (w["window_id"] - F.col("first")).cast("int")).alias("starts"),
        F.transform("windows", lambda w: w["label"].cast("int")).alias("labels"),
        F.size("rows").alias("row_count"), F.flatten(F.transform("rows", lambda r: r["features"])).alias("features"))


def store_training_set(rows: DataFrame, keys: DataFrame, classes: int, path: str) -> TrainingSet:
    """Write the blocks of a window set.  Windows with a label outside ``0..classes - 1`` teach nothing."""
    spark = rows.sparkSession
    known = keys.where((F.col("split") != "train") | F.col("label").between(0, classes - 1))
    (window_blocks(rows, known).repartition("split", "step").write.mode("overwrite").partitionBy("split", "step").parquet(path))
    blocks = spark.read.parquet(path)
    weights = np.zeros(classes)
    for row in metrics.class_weights(known.where("split = 'train'")).collect():
        weights[row["class_id"]] = row["weight"]
    steps = blocks.where("split = 'train'").agg(F.max("step")).first()[0]
    return TrainingSet(blocks, 0 if steps is None else int(steps) + 1, weights)


def _windows(frame: pd.DataFrame, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contents and labels of a batch of blocks, some windows at a time; unknown values count as 0."""
    contents, labels, size = [], [], 0
    for block in frame.itertuples():
        values = np.nan_to_num(np.asarray(block.features, dtype=np.float64), nan=0.0).reshape(block.row_count, -1)
        view = np.lib.stride_tricks.sliding_window_view(values, length, axis=0).transpose(0, 2, 1)
        for at in range(0, len(block.starts), PASS_WINDOWS):
            contents.append(view[block.starts[at:at + PASS_WINDOWS]])
            labels.append(block.labels[at:at + PASS_WINDOWS])
            size += len(labels[-1])
            if size >= PASS_WINDOWS:
                yield np.concatenate(contents), np.concatenate(labels)
                contents, labels, size = [], [], 0
    if size:
        yield np.concatenate(contents), np.concatenate(labels)


def step_gradient(data: TrainingSet, step: int, tensors: Tensors, gamma: float, parts: int = GRADIENT_PARTS,
                  length: int = windows.WINDOW_LENGTH) -> tuple[float, int, Tensors]:
    """Summed loss, number of windows and mean gradient of one step's windows.

    Each pass through the network is in single precision, sums and weights are in double.
    """
    context = data.blocks.sparkSession.sparkContext
    names = sorted(tensors)
    shipped = context.broadcast((tensors, data.class_weights))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, class_weights = shipped.value
        loss, count, total = 0.0, 0, {name: np.zeros_like(weights[name]) for name in names}
        for frame in frames:
            for contents, labels in _windows(frame, length):
                own, gradient = loss_gradient(contents, labels, class_weights, weights, gamma, np.float32)
                loss, count = loss + own, count + len(labels)
                for name in names:
                    total[name] += gradient[name]
        if count:
            yield pd.DataFrame({"loss": [loss], "windows": [count], "gradient": [np.concatenate([total[n].ravel() for n in names])]})

    # Dealt in turn into a fixed number of parts: all have as much to do, and sums don't depend on the cluster.
    blocks = data.blocks.where((F.col("split") == "train") & (F.col("step") == step))
    dealt = blocks.repartitionById(parts, (F.col("chunk") % parts).cast("int")).sortWithinPartitions("chunk", "source", "first")
    sums = dealt.mapInPandas(run, "loss double, windows long, gradient array<double>").collect()
    sums.sort(key=lambda row: (row["windows"], row["loss"]))
    shipped.unpersist()
    count = sum(row["windows"] for row in sums)
    flat = np.sum([row["gradient"] for row in sums], axis=0) / count
    edges = np.cumsum([tensors[name].size for name in names])[:-1]
    return sum(row["loss"] for row in sums), count, {n: g.reshape(tensors[n].shape) for n, g in zip(names, np.split(flat, edges))}


def validate(data: TrainingSet, tensors: Tensors, length: int = windows.WINDOW_LENGTH) -> tuple[float, int]:
    """Support-weighted F1 over the validation windows, and how many classes the weights predict there."""
    shipped = data.blocks.sparkSession.sparkContext.broadcast(tensors)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for contents, labels in _windows(frame, length):
                yield pd.DataFrame({"label": labels, "pred": lstm.ranking_logits(contents, shipped.value).argmax(axis=1)})

    preds = data.blocks.where("split = 'val'").mapInPandas(run, "label int, pred int")
    tallies = preds.groupBy("label", "pred").count().collect()   # at most one row for each pair of classes
    shipped.unpersist()
    score = weighted_f1({(row["label"], row["pred"]): row["count"] for row in tallies})
    return score, len({row["pred"] for row in tallies})


def weighted_f1(tallies: dict[tuple[int, int], int]) -> float:
    """F1 of each true class weighted by its windows, from counts by ``(label, pred)``; unknown labels don't count."""
    known = {pair: n for pair, n in tallies.items() if pair[0] >= 0}
    total = score = 0.0
    for cls in {label for label, _ in known}:
        support = sum(n for (label, _), n in known.items() if label == cls)
        predicted = sum(n for (_, pred), n in known.items() if pred == cls)
        total += support
        score += support * 2 * known.get((cls, cls), 0) / (support + predicted)
    return score / total if total else 0.0


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of this module; one that was never written is empty."""
    return ledger_ops.read_or_empty(spark, path, schema)


def _add_row(spark: SparkSession, path: str, schema: str, row: tuple) -> None:
    """Append one row as one file, which shows up whole or not at all."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def _pack(**kinds: Tensors) -> list[tuple]:
    return [(kind, name, list(value.shape), value.ravel().tolist()) for kind, tensors in kinds.items() for name, value in tensors.items()]


def _unpack(tensors: list, kind: str = "weights") -> Tensors:
    return {t["name"]: np.array(t["values"]).reshape(t["shape"]) for t in tensors if t["kind"] == kind}


def train(dataset_id: str, data: TrainingSet, start: Tensors, out_dir: str, settings: Settings = Settings()) -> Iterator[dict]:
    """Train epoch by epoch, going on after the last one stored in ``out_dir``.

    Yields every epoch of the data set in order, stored ones included: ``epoch``,
    ``train_loss`` (the mean over windows), ``val_f1``, ``pred_classes``, and ``best_epoch``, the one with the
    highest ``val_f1`` so far, the earlier of equals.  Stops after ``patience`` epochs
    without a better one.
    """
    spark, path = data.blocks.sparkSession, f"{out_dir}/epochs"
    figures = [c for c in _stored(spark, path, EPOCH_SCHEMA).columns if c != "tensors"]
    done = _stored(spark, path, EPOCH_SCHEMA).where(F.col("dataset_id") == dataset_id)
    history = [row.asDict() for row in done.select(*figures).orderBy("epoch").collect()]
    yield from history
    model = Adam(dict(start))
    if history:
        saved = done.where(F.col("epoch") == len(history)).first()
        model = Adam(*(_unpack(saved["tensors"], kind) for kind in ("weights", "first", "second")), saved["updates"])
    best = max((h["val_f1"], -h["epoch"]) for h in history) if history else (-1.0, 0)
    for epoch in range(len(history) + 1, settings.epochs + 1):
        if epoch + best[1] > settings.patience and best[1]:
            return
        rate = settings.rate * settings.rate_drop ** ((epoch - 1) // settings.drop_every)
        loss = count = 0
        for step in range(data.steps):
            own, size, gradient = step_gradient(data, step, model.tensors, settings.gamma)
            model.update(gradient, rate)
            loss, count = loss + own, count + size
        score, classes = validate(data, model.tensors)
        best = max(best, (score, -epoch))
        row = (dataset_id, epoch, loss / count, score, classes, -best[1], model.updates)
        _add_row(spark, path, EPOCH_SCHEMA, (*row, _pack(weights=model.tensors, first=model.first, second=model.second)))
        yield dict(zip(figures, row))


def epoch_weights(spark: SparkSession, out_dir: str, dataset_id: str, epoch: int) -> Tensors:
    """The weights after one stored epoch."""
    stored = _stored(spark, f"{out_dir}/epochs", EPOCH_SCHEMA)
    return _unpack(stored.where((F.col("dataset_id") == dataset_id) & (F.col("epoch") == epoch)).first()["tensors"])


def published_weights(spark: SparkSession, out_dir: str) -> tuple[int, Tensors] | None:
    """The version in use and its weights; None before the first."""
    latest = _stored(spark, f"{out_dir}/published", PUBLISHED_SCHEMA).orderBy(F.desc("version")).first()
    return (latest["version"], _unpack(latest["tensors"])) if latest else None


def publish(spark: SparkSession, out_dir: str, dataset_id: str, epoch: int, best: Tensors) -> None:
    """Blend an epoch's best weights into the published ones as a new version, once."""
    path = f"{out_dir}/published"
    if not _stored(spark, path, PUBLISHED_SCHEMA).where((F.col("dataset_id") == dataset_id) & (F.col("epoch") == epoch)).isEmpty():
        return
    version, old = published_weights(spark, out_dir) or (0, None)
    blended = {n: PUBLISHED_SHARE * old[n] + (1 - PUBLISHED_SHARE) * w for n, w in best.items()} if old else best
    _add_row(spark, path, PUBLISHED_SCHEMA, (version + 1, dataset_id, epoch, _pack(weights=blended)))


def trainable_datasets(keys: DataFrame, ledger: DataFrame, classes: int) -> list[str]:
    """Stamps not recorded for stage ``training`` that have validation windows and two classes to learn, in order."""
    known = F.when((F.col("split") == "train") & F.col("label").between(0, classes - 1), F.col("label"))
    fit = (keys.groupBy("dataset_id").agg(F.count_distinct(known).alias("classes"), F.count_if(F.col("split") == "val").alias("val"))
           .where("classes > 1 and val > 0").withColumn("path", F.concat(F.lit(f"{DATASET_FOLDER}/"), "dataset_id")))
    pending = fit.join(ledger.where("stage = 'training'").select("path"), "path", "left_anti")
    return [row["dataset_id"] for row in pending.select("dataset_id").orderBy("dataset_id").collect()]


def publish_pending(spark: SparkSession, features: DataFrame, keys: DataFrame, start: Tensors, ledger_path: str, out_dir: str,
                    settings: Settings = Settings()) -> DataFrame:
    """Train on every pending data set and publish after each epoch; see the module's description.

    ``keys`` lists windows as ``dataset_id, split, ord, source, window_id`` with their
    ``label``.  An epoch's best weights are published if they predict two classes or
    more.  Returns one row for each data set and epoch.
    """
    lstm.check_lstm(start)
    classes = start["fc.bias"].size
    reports = f"{out_dir}/reports"
    pending = trainable_datasets(keys, ledger_ops.read_ledger(spark, ledger_path), classes)
    if pending:
        windows.without_gaps(features).write.mode("overwrite").parquet(f"{out_dir}/rows")
        features = spark.read.parquet(f"{out_dir}/rows")
    for dataset_id in pending:
        data = store_training_set(features, keys.where(F.col("dataset_id") == dataset_id), classes, f"{out_dir}/blocks/{dataset_id}")
        reported = {r["epoch"] for r in _stored(spark, reports, REPORT_SCHEMA).where(F.col("dataset_id") == dataset_id).collect()}
        history = {}
        for row in train(dataset_id, data, start, out_dir, settings):
            history[row["epoch"]] = row
            if row["epoch"] in reported:
                continue
            best = history[row["best_epoch"]]
            if best["pred_classes"] > 1:
                publish(spark, out_dir, dataset_id, row["epoch"], epoch_weights(spark, out_dir, dataset_id, best["epoch"]))
            version, weights = published_weights(spark, out_dir) or (None, None)
            score = validate(data, weights)[0] if weights else None
            _add_row(spark, reports, REPORT_SCHEMA, (dataset_id, row["epoch"], best["epoch"], best["pred_classes"], version, score))
        ledger_ops.append_ledger(spark, ledger_path, "training", [f"{DATASET_FOLDER}/{dataset_id}"])
    return _stored(spark, reports, REPORT_SCHEMA)


def _start(spark: SparkSession, root: str) -> Tensors:
    return lstm.load_weights(read_table(spark, root, START_WEIGHTS).withColumn("model", F.lit("start")), "start")


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the data set that the stored feature rows make; one row for each epoch."""
    work = new_work_dir(spark, "training")
    rows = read_table(spark, root, FLOW_FEATURES).select("source", "pos", "features", "label")
    windows.without_gaps(rows).write.parquet(f"{work}/rows")
    dataset_keys(windows.window_keys(rows)).write.parquet(f"{work}/keys")
    start = _start(spark, root)
    data = store_training_set(spark.read.parquet(f"{work}/rows"), spark.read.parquet(f"{work}/keys"), start["fc.bias"].size, f"{work}/blocks")
    for _ in train("features", data, start, work):
        pass
    return _stored(spark, f"{work}/epochs", EPOCH_SCHEMA).drop("dataset_id", "updates", "tensors")


def publish_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the stored data sets not trained yet and publish blended weights after every epoch."""
    work = new_work_dir(spark, "publishing")
    read_table(spark, root, INGEST_LEDGER).write.parquet(f"{work}/ledger")
    rows = read_table(spark, root, FLOW_FEATURES).select("source", "pos", "features", "label")
    keys = read_table(spark, root, DATASET_WINDOWS).join(windows.window_keys(rows), ["source", "window_id"])
    return publish_pending(spark, rows, keys, _start(spark, root), f"{work}/ledger", work)
