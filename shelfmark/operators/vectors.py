"""Nearest user vectors: exact top-k by cosine or Pearson correlation.

All-pairs similarity is quadratic, so it is computed as blocked matrix products rather
than a row-level cross join. Vectors are normalised once in Spark (Pearson: centred
first), both sides are hashed into blocks, and every (left block, right block) pair is
one cogroup task that multiplies the two blocks with numpy and keeps only each left
vector's best ``k`` candidates of that right block. A final window keeps the global top
``k``. Every vector travels once for each block of the other side, so blocks are as large
as a task's memory allows (``BLOCK_VALUES``), and products are made a few rows at a time.
Vectors of different length are never paired (the dimension is part of the block key), nor
are vectors of zero norm (or zero variance for Pearson).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.topk import tie_key, tie_keys, top_k
from shelfmark.session import work_partitions

# Vector components of one block (32 MB), and scores that a task holds at a time.
BLOCK_VALUES = 1 << 22
CHUNK_SCORES = 1 << 22
# k-means iterations for the approximate search; cell quality only moves the probe
# count, which is chosen from the measured recall, never the recall itself
KMEANS_ITERATIONS = 20
NEIGHBOUR_SCHEMA = "user_id bigint, neighbour_id bigint, similarity double"


def block_grid(n_left: int, n_right: int, block_rows: int, tasks: int) -> tuple[int, int]:
    """Blocks of the left and of the right side: at most about ``block_rows`` vectors in
    each, and enough pairs of blocks to give every task work. The smaller side is cut into
    fewer blocks, as the other side is copied for each of them."""
    left = max(1, math.ceil(n_left / block_rows), round(math.sqrt(tasks * n_left / max(1, n_right))))
    return left, max(1, math.ceil(n_right / block_rows), math.ceil(tasks / left))


def grid_partitions(groups: int, tasks: int) -> int:
    """Enough partitions that few of them get two pairs of blocks."""
    return max(tasks, min(4 * groups, 2000))


def _scaled(centre: bool):
    def run(batches):
        for batch in batches:
            vectors = batch["v"]
            size = pc.list_value_length(vectors).to_numpy()
            flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(size)), size)
            if centre:
                flat = flat - (np.bincount(row, flat, len(size)) / size)[row]
            norm = np.sqrt(np.bincount(row, flat * flat, len(size)))
            kept = (norm > 0) & (norm < np.inf)
            unit = flat[kept[row]] / norm[row[kept[row]]]
            ends = np.concatenate([[0], np.cumsum(size[kept])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].filter(pa.array(kept)), pa.array(size[kept], "int32"),
                 pa.ListArray.from_arrays(ends, unit)], ["id", "dim", "unit"])
    return run


def normalised(vectors: DataFrame, id_col: str, vec_col: str, centre: bool) -> DataFrame:
    """``id, dim, unit`` with the vector as doubles scaled to unit length (centred on
    its own component mean first when ``centre``); vectors of zero length or with missing
    components are dropped."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).cast("array<double>").alias("v"))
    return rows.where(F.size("v") > 0).mapInArrow(_scaled(centre), "id bigint, dim int, unit array<double>")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy().astype(np.float64, copy=False)
    return flat.reshape(len(column), -1)


def first_of_each(groups: np.ndarray, n: int) -> np.ndarray:
    """Marks the first ``n`` entries of every run of equal values in sorted ``groups``."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < n


def floors(scores: np.ndarray, k: int, slack: float = 1e-10) -> np.ndarray:
    """Per row a value, little below its k-th largest, that at least ``k`` scores reach."""
    groups = 16 * k
    if scores.shape[1] >= 2 * groups:  # maxima of groups stand for their scores
        whole = scores.shape[1] // groups * groups
        scores = scores[:, :whole].reshape(len(scores), -1, groups).max(axis=1)
    if scores.shape[1] <= k:
        return np.full((len(scores), 1), -np.inf)
    kth = np.partition(scores, -k, axis=1)[:, -k, None]
    return kth - np.abs(kth) * slack  # ties are equal in 12 digits


def _scaled_singles(x: np.ndarray, each: bool) -> np.ndarray:
    """The rows in single precision, divided by their own length (``each``) or by that of the
    longest one."""
    norm = np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    if not each:
        norm = norm[np.isfinite(norm)].max(initial=0.0)
    return (x / np.where(norm > 0, norm, 1.0)).astype(np.float32)


def _products(a: np.ndarray, b: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    step = max(1, CHUNK_SCORES // max(1, a.shape[1]))
    return np.concatenate([np.empty(0)] + [
        np.einsum("ij,ij->i", a[row[at:at + step]], b[column[at:at + step]]) for at in range(0, len(row), step)])


def _promising(scores: np.ndarray, k: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """``row, column`` of the scores that are at most ``margin`` below the ``k`` largest of their row."""
    groups = 16 * k
    whole = scores.shape[1] // groups * groups
    if whole < 2 * groups:
        row, column = np.nonzero(scores >= floors(scores, k) - margin)
    else:  # only groups with a large maximum are looked through
        parts = scores[:, :whole].reshape(len(scores), -1, groups)
        best = parts.max(axis=1)
        least = floors(best, k) - margin
        at, group = np.nonzero(best >= least)
        member, nth = np.nonzero(parts[at, :, group] >= least[at])
        row, column = np.nonzero(scores[:, whole:] >= least)
        row = np.concatenate([at[member], row])
        column = np.concatenate([nth * groups + group[member], column + whole])
    real = scores[row, column] > -np.inf
    return row[real], column[real]


def _largest(a: np.ndarray, b: np.ndarray, b_ids: np.ndarray, k: int,
             barred: tuple[np.ndarray, np.ndarray]):
    """``row, column, score`` of the ``k`` largest products of every row of ``a`` with the rows
    of ``b``, ties to the smaller id. The pairs ``barred`` (rows ascending, columns) are left out.

    All products are formed in single precision, of rows no longer than 1, so that their error is
    below half of ``margin``. Those that can be among the largest are computed again in double."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    quick_a, quick_b = _scaled_singles(a, True), _scaled_singles(b, False).T
    margin = (a.shape[1] + 8) * np.finfo(np.float32).eps
    step = max(1, CHUNK_SCORES // max(1, len(b)))
    for start in range(0, len(a), step):
        quick = quick_a[start:start + step] @ quick_b
        out = slice(*np.searchsorted(barred[0], [start, start + len(quick)]))
        quick[barred[0][out] - start, barred[1][out]] = -np.inf
        row, column = _promising(quick, k, margin)
        score = _products(a[start:start + step], b, row, column)
        order = np.lexsort((b_ids[column], -tie_keys(score), row))
        order = order[first_of_each(row[order], k)]
        found.append((row[order] + start, column[order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _barred_pairs(rows: np.ndarray, ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (row, id) as rows and columns, where ``b_ids`` are the ids of the columns."""
    order = np.argsort(b_ids, kind="stable")
    first = np.searchsorted(b_ids, ids, "left", order)
    count = np.searchsorted(b_ids, ids, "right", order) - first
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(rows, count), order[np.repeat(first, count) + nth]


def _block_top(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"user_id": pa.array([], "int64"), "neighbour_id": pa.array([], "int64"),
                             "similarity": pa.array([], "double")})
        ids, others, b = left["id"].to_numpy(), right["r_id"].to_numpy(), _matrix(right["r_unit"])
        # of equal vectors only the smallest ids can be listed
        kind = np.unique(b, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((others, kind))
        kept = order[first_of_each(kind[order], k + 1)]
        others, b = others[kept], b[kept]
        row, column, score = _largest(_matrix(left["unit"]), b, others, k,
                                      _barred_pairs(np.arange(len(ids)), ids, others))
        return pa.table({"user_id": ids[row], "neighbour_id": others[column], "similarity": score})
    return run


def _block_rows(units: DataFrame, vec_col: str, block_rows: int | None) -> tuple[int, int]:
    """The number of vectors, and how many of them make a block."""
    n, dim = units.agg(F.count(F.lit(1)), F.max(F.size(vec_col))).first()
    return n, block_rows or max(1, BLOCK_VALUES // max(1, dim or 1))


def nearest_vectors(vectors: DataFrame, k: int = 40, measure: str = "cosine",
                    id_col: str = "user_id", vec_col: str = "features",
                    block_rows: int | None = None) -> DataFrame:
    """For each vector, the ``k`` most similar other vectors:
    ``user_id, rank, neighbour_id, similarity`` (rank 1 = most similar; ties in the
    rounded similarity go to the smaller id)."""
    if measure not in ("cosine", "pearson"):
        raise ValueError(f"unknown measure {measure!r}")
    units = normalised(vectors, id_col, vec_col, centre=(measure == "pearson"))
    n, rows = _block_rows(units, "unit", block_rows)
    tasks = work_partitions(vectors.sparkSession)
    lefts, rights = block_grid(n, n, rows, tasks)
    parts = grid_partitions(lefts * rights, tasks)

    def block(blocks: int):
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = units.select("dim", block(lefts).alias("lb"), every(rights).alias("rb"), "id", "unit")
    # the right side gets its own column names: a cogroup of two projections of one
    # DataFrame must not share attribute names, or one side loses its columns
    right = units.select(F.col("dim").alias("r_dim"), every(lefts).alias("r_lb"),
                         block(rights).alias("r_rb"), F.col("id").alias("r_id"),
                         F.col("unit").alias("r_unit"))
    left = left.repartition(parts, "dim", "lb", "rb")
    right = right.repartition(parts, "r_dim", "r_lb", "r_rb")
    candidates = (left.groupBy("dim", "lb", "rb")
                  .cogroup(right.groupBy("r_dim", "r_lb", "r_rb"))
                  .applyInArrow(_block_top(k), NEIGHBOUR_SCHEMA))
    return _ranked(candidates, k, tasks)


def _ranked(candidates: DataFrame, k: int, tasks: int) -> DataFrame:
    # each task has one list a vector, which a limit before the shuffle could not shorten
    ranked = top_k(candidates.repartition(tasks, "user_id"), "user_id", "neighbour_id", k,
                   score="similarity")
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"),
                         "neighbour_id", "similarity")


def _block_products(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"l": pa.array([], "int64"), "r": pa.array([], "int64"),
                             "score": pa.array([], "double")})
        ids, others = left["id"].to_numpy(), right["r_id"].to_numpy()
        out = left["left_out"].combine_chunks()
        barred = _barred_pairs(pc.list_parent_indices(out).to_numpy(), pc.list_flatten(out).to_numpy(), others)
        row, column, score = _largest(_matrix(left["features"]), _matrix(right["r_features"]), others, k, barred)
        return pa.table({"l": ids[row], "r": others[column], "score": score})
    return run


def top_products(left: DataFrame, right: DataFrame, k: int, left_id: str, right_id: str,
                 excluded: DataFrame | None = None, vec_col: str = "features",
                 block_rows: int | None = None) -> DataFrame:
    """For each left vector, the ``k`` right vectors with the largest dot products, as
    ``<left_id>, <right_id>, predicted_rate``. Blocked like ``nearest_vectors``.

    Pairs in ``excluded`` (``left_id, right_id``) are passed over inside the blocks: each
    block gets those of its own right vectors only, so a left vector with very many
    excluded partners neither lengthens its lists nor travels with all of them."""
    n_left, left_rows = _block_rows(left, vec_col, block_rows)
    n_right, right_rows = _block_rows(right, vec_col, block_rows)
    tasks = work_partitions(left.sparkSession)
    lb_count, rb_count = block_grid(n_left, n_right, min(left_rows, right_rows), tasks)
    parts = grid_partitions(lb_count * rb_count, tasks)
    l = left.select(F.col(left_id).cast("bigint").alias("id"), F.col(vec_col).alias("features"))
    r = right.select(F.col(right_id).cast("bigint").alias("r_id"), F.col(vec_col).alias("r_features"))
    lsel = l.select(F.pmod(F.xxhash64("id"), F.lit(lb_count)).cast("int").alias("lb"),
                    F.explode(F.sequence(F.lit(0), F.lit(rb_count - 1))).alias("rb"), "*")
    rsel = r.select(F.explode(F.sequence(F.lit(0), F.lit(lb_count - 1))).alias("r_lb"),
                    F.pmod(F.xxhash64("r_id"), F.lit(rb_count)).cast("int").alias("r_rb"), "*")
    if excluded is None:
        lsel = lsel.withColumn("left_out", F.lit(None).cast("array<bigint>"))
    else:
        pairs = excluded.select(F.col(left_id).alias("id"), F.col(right_id).cast("bigint").alias("_r"))
        lsel = lsel.join(pairs.groupBy(
            "id", F.pmod(F.xxhash64("_r"), F.lit(rb_count)).cast("int").alias("rb")).agg(
            F.collect_set("_r").alias("left_out")), ["id", "rb"], "left")
    lsel = lsel.repartition(parts, "lb", "rb")
    rsel = rsel.repartition(parts, "r_lb", "r_rb")
    out = (lsel.groupBy("lb", "rb").cogroup(rsel.groupBy("r_lb", "r_rb"))
           .applyInArrow(_block_products(k), "l bigint, r bigint, score double"))
    return top_k(out.repartition(tasks, "l"), "l", "r", k).select(F.col("l").alias(left_id), F.col("r").alias(right_id),
                                          F.col("score").alias("predicted_rate"))


def _probed(a: np.ndarray, centres: np.ndarray, sizes: np.ndarray, least: int, probes: int) -> np.ndarray:
    """Marks for each vector the cells to search: the ``probes`` cells of the most similar
    centroids, and more in the same order until they hold ``least`` vectors."""
    order = np.argsort(-(a @ centres.T), axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    marks = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(marks, order, (np.arange(len(centres)) < probes) | (before < least), axis=1)
    return marks


def _cell_top(k: int, centres: np.ndarray, sizes: np.ndarray, probes: int):
    """The best ``k`` right vectors of the cells that each left vector searches."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(left) and len(right):
            right = right.sort_by([("r_cell", "ascending"), ("r_id", "ascending")])
            a, ids, b, others = (_matrix(left["unit"]), left["id"].to_numpy(), _matrix(right["r_unit"]),
                                 right["r_id"].to_numpy())
            bounds = np.searchsorted(right["r_cell"].to_numpy(), np.arange(len(centres) + 1))
            step = max(1, CHUNK_SCORES // max(len(centres), int(np.diff(bounds).max()), 8 * k))
            for start in range(0, len(a), step):
                own, q = ids[start:start + step], a[start:start + step]
                marks = _probed(q, centres, sizes, k + 1, probes)
                best, who = np.full((len(q), k), -np.inf), np.zeros((len(q), k), dtype=np.int64)
                for cell in np.flatnonzero(np.diff(bounds)):
                    members = slice(bounds[cell], bounds[cell + 1])
                    rows = np.flatnonzero(marks[:, cell])
                    scores = q[rows] @ b[members].T
                    scores[own[rows, None] == others[members]] = -np.inf
                    better = scores.max(axis=1, initial=-np.inf) > best[rows].min(axis=1)
                    rows, scores = rows[better], scores[better]
                    both = np.hstack([best[rows], scores])
                    names = np.hstack([who[rows], np.broadcast_to(others[members], scores.shape)])
                    top = np.argpartition(both, -k, axis=1)[:, -k:]
                    best[rows] = np.take_along_axis(both, top, axis=1)
                    who[rows] = np.take_along_axis(names, top, axis=1)
                row, place = np.nonzero(best > -np.inf)
                found.append((own[row], who[row, place], best[row, place]))
        return pa.table(dict(zip(("user_id", "neighbour_id", "similarity"), map(np.concatenate, zip(*found)))))
    return run


def _probes_for_recall(spark, part: DataFrame, members: DataFrame, centres: np.ndarray,
                       k: int, recall_target: float, sample_size: int, seed: int) -> tuple[int, float]:
    """Smallest number of probed cells whose measured recall on a sample reaches the
    target. The sample's exact neighbours come from blocked products against all
    vectors (``sample_size`` x n work); only ``sample_size`` vectors and
    ``sample_size`` x k neighbour cells reach the driver."""
    sample = part.orderBy(F.xxhash64("id", F.lit(seed))).limit(sample_size)
    truth = top_products(sample.select(F.col("id").alias("q"), F.col("unit").alias("features")),
                         part.select(F.col("id").alias("n"), F.col("unit").alias("features")),
                         k + 1, "q", "n")
    truth = truth.where(F.col("q") != F.col("n"))
    w = Window.partitionBy("q").orderBy(tie_key("predicted_rate").desc(), F.col("n"))
    truth = truth.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    cells = truth.join(members.select(F.col("id").alias("n"), "cell"), "n").select("q", "cell")
    needed: dict[int, list[int]] = {}
    for row in cells.collect():
        needed.setdefault(row["q"], []).append(row["cell"])
    vecs = {row["id"]: np.array(row["unit"]) for row in sample.collect()}
    if not needed:
        return 1, 1.0
    positions = []
    for q, neighbour_cells in needed.items():
        order = np.argsort(-(centres @ vecs[q]), kind="stable")
        rank_of = np.empty(len(order), dtype=np.int64)
        rank_of[order] = np.arange(len(order))
        positions.append(np.sort(rank_of[neighbour_cells]) + 1)
    for probes in range(1, len(centres) + 1):
        recall = float(np.mean([np.count_nonzero(p <= probes) / len(p) for p in positions]))
        if recall >= recall_target:
            return probes, recall
    return len(centres), 1.0


def approx_nearest_vectors(vectors: DataFrame, k: int = 40, id_col: str = "user_id",
                           vec_col: str = "features", cells: int | None = None,
                           recall_target: float = 0.93, sample_size: int = 256,
                           seed: int = 42, block_rows: int | None = None) -> DataFrame:
    """Approximate cosine top-k for very many vectors (same columns as
    ``nearest_vectors``; every listed similarity is exact, a list may miss some true
    neighbours).

    Unit vectors are clustered into about sqrt(n) cells with Spark ML's k-means. The
    number of cells each vector searches (the cells of its most similar centroids) is
    the smallest that reaches ``recall_target`` on a sample of vectors whose exact
    neighbours are computed, so the stated recall holds however clustered the vectors
    are; every vector searches at least enough cells to hold k other vectors. Vectors are
    dealt to blocks as in the exact search, and the cells are searched inside the blocks, so
    a vector travels once for each block and not for each cell it searches. The measured sample recall and
    probe count are attached as the DataFrame's ``sample_recall`` / ``probes``
    attributes."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    units = normalised(vectors, id_col, vec_col, centre=False)
    spark = vectors.sparkSession
    out, stats = None, []
    for (dim,) in units.select("dim").distinct().collect():
        part = units.where(F.col("dim") == dim).select("id", "unit")
        n = part.count()
        n_cells = cells or max(1, int(math.sqrt(n)))
        feats = part.select("id", "unit", array_to_vector("unit").alias("fv"))
        model = KMeans(k=n_cells, seed=seed, featuresCol="fv", predictionCol="cell",
                       maxIter=KMEANS_ITERATIONS).fit(feats)
        centres = np.array([c / (np.linalg.norm(c) or 1.0) for c in model.clusterCenters()])
        members = model.transform(feats).select("id", "unit", F.col("cell").cast("int"))
        sizes = np.zeros(len(centres), dtype=np.int64)
        for r in members.groupBy("cell").count().collect():
            sizes[r["cell"]] = r["count"]
        probes, recall = _probes_for_recall(spark, part, members, centres, k, recall_target,
                                            sample_size, seed)
        stats.append((int(dim), probes, recall))
        tasks = work_partitions(spark)
        lefts, rights = block_grid(n, n, block_rows or max(1, BLOCK_VALUES // dim), tasks)
        parts = grid_partitions(lefts * rights, tasks)
        left = part.select(F.pmod(F.xxhash64("id"), F.lit(lefts)).cast("int").alias("lb"),
                           F.explode(F.sequence(F.lit(0), F.lit(rights - 1))).alias("rb"), "id", "unit")
        right = members.select(F.explode(F.sequence(F.lit(0), F.lit(lefts - 1))).alias("r_lb"),
                               F.pmod(F.xxhash64("id"), F.lit(rights)).cast("int").alias("r_rb"),
                               F.col("cell").alias("r_cell"), F.col("id").alias("r_id"),
                               F.col("unit").alias("r_unit"))
        found = (left.repartition(parts, "lb", "rb").groupBy("lb", "rb")
                 .cogroup(right.repartition(parts, "r_lb", "r_rb").groupBy("r_lb", "r_rb"))
                 .applyInArrow(_cell_top(k, centres, sizes, probes), NEIGHBOUR_SCHEMA))
        out = found if out is None else out.unionByName(found)
    result = _ranked(out, k, work_partitions(spark))
    result.sample_stats = stats
    return result
