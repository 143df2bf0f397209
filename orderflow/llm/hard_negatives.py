"""Finds hard negatives for contrastive training: rows with another label that are nearly, but
not quite, as similar to an anchor as the anchor's own best partners.

Similarity is the exact inner product of integer vectors, worked out by the Method of Four
Russians: for every eight dimensions of an anchor, a table holds the sums of all 256 subsets.
A candidate's vector is stored as bit planes, so each byte of a plane selects one such sum,
and shifting and adding the selected sums gives the score. Anchors and candidates meet in
cells of bounded size, and only each cell's best leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.storage import stored

#: Anchors and candidates of a cell, and how many of each are scored at once.
BLOCK, SLICE = 4096, 8192
_ANCHORS, _ROWS = 256, 1024
#: Components at or beyond this have no exact 64-bit score.
LIMIT = 1 << 27


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The table (groups, 256, anchors) of sums over all subsets of every eight dimensions.
    `anchors` is (anchors, dimensions), with a multiple of eight dimensions."""
    most = int(np.abs(anchors).sum(1).max(initial=0))
    kind = next(k for k in (np.int16, np.int32, np.int64) if most <= np.iinfo(k).max)
    parts = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    table = np.zeros((len(parts), 256, len(anchors)), kind)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + parts[:, bit, None]
    return table


def bit_planes(values: np.ndarray, depth: int) -> np.ndarray:
    """Rows of integers as bytes (rows, depth, groups): plane d holds bit d of every component
    in two's complement."""
    planes = [np.packbits((values >> d & 1).astype(np.uint8), axis=1, bitorder="little") for d in range(depth)]
    return np.stack(planes, 1)


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors) of the rows' bit planes with the anchors of a table."""
    rows, depth, groups = planes.shape
    most = int(np.abs(table).max(initial=0)) * groups << depth
    total = np.zeros((rows, table.shape[2]), np.int32 if most < 1 << 31 else np.int64)
    plane, part = np.empty(total.shape, table.dtype), np.empty(total.shape, table.dtype)
    for d in reversed(range(depth)):
        np.take(table[0], planes[:, d, 0], 0, plane, "clip")
        for g in range(1, groups):
            np.take(table[g], planes[:, d, g], 0, part, "clip")
            plane += part
        total <<= 1
        # The highest bit of a number in two's complement counts as negative.
        np.subtract(total, plane, total) if d == depth - 1 else np.add(total, plane, total)
    return total


def _matrix(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    """A list column as rows of numbers; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _usable(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector of integers) of the rows that take part, one per id."""
    units = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    # A null or NaN fails the comparison as much as a number that is too large.
    sound = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(sound)
    least = rows.select(F.col(key).alias("id"), F.struct(F.col(label).alias("label"), units.cast("array<int>").alias("vector")).alias("row"))
    return least.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _cells(anchors: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the columns team, block and slice, so that every anchor meets every row
    of its team in exactly one cell."""
    shape = anchors.groupBy("team").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        rows.groupBy("team").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")), "team")
    # Every row is in one part of its own side and is repeated for each part of the other.
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    return (anchors.join(shape, "team").withColumn("block", part("blocks")).withColumn("slice", each("slices")).drop("blocks", "slices"),
            rows.join(shape, "team").withColumn("slice", part("slices")).withColumn("block", each("blocks")).drop("blocks", "slices"))


def _meet(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    anchors, rows = _cells(anchors, rows)
    rows = rows.toDF(*[f"{c}_" for c in rows.columns])
    cell = ["team", "block", "slice"]
    return anchors.groupBy(cell).cogroup(rows.groupBy([f"{c}_" for c in cell])).applyInArrow(compare, schema)


def mine_hard_negatives(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 3, lower: int = 50, upper: int = 95) -> DataFrame:
    """For every row that `anchor` selects and each of its best `positives` partners with the same
    label, the best `negatives` rows of another label whose score lies between `lower` and `upper`
    percent of the partner's: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Components are multiplied by `scale` and rounded down first. Of equal
    scores, the smaller key comes first.

    Rows without a key, a label or a vector, or with a component that is null, not finite or at
    least LIMIT after scaling, take no part. Missing components at the end of a vector are 0.
    Rows with one key count once: the least by label, then vector. Other columns are ignored."""
    kind, label_kind = (rows.schema[c].dataType.simpleString() for c in (key, label))
    ready = stored(_usable(rows, key, vector, label, scale), "vectors")
    most, size = ready.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    dimensions = max(8, -(-(size or 0) // 8) * 8)
    depth = int(most or 0).bit_length() + 1

    def pack(batches):
        for batch in batches:
            planes = bit_planes(_matrix(batch["vector"], dimensions), depth).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([p.tobytes() for p in planes], pa.binary())],
                                             ["id", "label", "planes"])

    packed = stored(ready.mapInArrow(pack, f"id {kind}, label {label_kind}, planes binary"), "planes")
    anchors = ready.join(rows.where(anchor).select(F.col(key).alias("id")).distinct(), "id", "left_semi")

    def sides(queries: pa.Table, found: pa.Table):
        """Both sides of a cell, the rows in the order of their ids, and their planes."""
        found = found.sort_by("id_").combine_chunks()
        planes = np.frombuffer(b"".join(found["planes_"].to_pylist()), np.uint8).reshape(len(found), depth, -1)
        return queries.combine_chunks(), found, planes

    def blocks(queries: pa.Table, planes: np.ndarray):
        vectors = _matrix(queries["vector"], dimensions)
        for a in range(0, len(vectors), _ANCHORS):
            table = subset_sums(vectors[a : a + _ANCHORS])
            yield a, ((r, scores(table, planes[r : r + _ROWS])) for r in range(0, len(planes), _ROWS))

    def partners(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(found):
            queries, found, planes = sides(queries, found)
            n, own = len(found), pc.fill_null(pc.index_in(queries["id"], found["id_"].combine_chunks()), -1).to_numpy()
            for a, parts in blocks(queries, planes):
                best = None
                for r, score in parts:
                    # One number per row: by score, then by the earlier id. The anchor itself is no partner.
                    place = score.astype(np.int64)
                    mine = own[a : a + place.shape[1]]
                    inside = np.flatnonzero((mine >= r) & (mine < r + len(place)))
                    order = np.repeat(np.arange(r, r + len(place))[:, None], place.shape[1], 1)
                    order[mine[inside] - r, inside] = -1
                    best = (place, order) if best is None else (np.vstack([best[0], place]), np.vstack([best[1], order]))
                    place, order = best
                    ranked = np.lexsort((order, -place, order < 0), axis=0)[:positives]
                    best = np.take_along_axis(place, ranked, 0), np.take_along_axis(order, ranked, 0)
                rank, column = np.nonzero(best[1] >= 0)
                out.append((column + a, best[1][rank, column], best[0][rank, column]))
        who, partner, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        return pa.table([queries["id"].take(pa.array(who)), found["id_"].take(pa.array(partner)), pa.array(score)],
                        ["anchor_id", "positive_id", "positive_score"])

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = _meet(anchors.withColumn("team", F.col("label")), packed.withColumn("team", F.col("label")), partners,
                 f"anchor_id {kind}, positive_id {kind}, positive_score long")
    best = best.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    best = stored(best.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("partners"),
                                                F.collect_list("positive_score").alias("partner_scores")), "partners")

    def rivals(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(found):
            queries, found, planes = sides(queries, found)
            labels = pc.index_in(found["label_"], pc.unique(found["label_"])).to_numpy()
            own = pc.fill_null(pc.index_in(queries["label"], pc.unique(found["label_"])), -1).to_numpy()
            bounds = [[(-(-lower * s // 100), upper * s // 100) for s in each] for each in queries["partner_scores"].to_pylist()]
            least = np.array([min(low for low, _ in each) for each in bounds])
            most = np.array([max(high for _, high in each) for each in bounds])
            for a, parts in blocks(queries, planes):
                near = []
                for r, score in parts:
                    b = a + score.shape[1]
                    row, column = np.nonzero((score >= least[a:b]) & (score <= most[a:b]) & (labels[r : r + len(score), None] != own[a:b]))
                    near.append((column, row + r, score[row, column].astype(np.int64)))
                column, row, score = (np.concatenate(c) for c in zip(*near))
                order = np.lexsort((row, -score, column))
                row, score = row[order], score[order]
                ends = np.searchsorted(column[order], np.arange(b - a + 1))
                for i in range(b - a):
                    part = slice(ends[i], ends[i + 1])
                    for q, (low, high) in enumerate(bounds[a + i]):
                        at = ends[i] + np.searchsorted(-score[part], -high)
                        out += [(a + i, q, row[k], score[k]) for k in range(at, min(at + negatives, ends[i + 1])) if score[k] >= low]
        who, which, rival, score = zip(*out) if out else ((),) * 4
        chosen = queries.take(pa.array(who, pa.int64()))
        pick = lambda name: [each[q] for each, q in zip(chosen[name].to_pylist(), which)]
        return pa.table([chosen["id"], pa.array(pick("partners"), queries["id"].type), found["id_"].take(pa.array(rival, pa.int64())),
                         pa.array(pick("partner_scores"), pa.int64()), pa.array(score, pa.int64())], names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    asking = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id").withColumn("team", F.lit(0))
    found = _meet(asking, packed.withColumn("team", F.lit(0)), rivals, f"anchor_id {kind}, positive_id {kind}, "
                  f"negative_id {kind}, positive_score long, negative_score long")
    pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(pair)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
