"""Near-duplicate embeddings, found with an inverted multi-index."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.llm.links import components, linked_pairs, shared_buckets
from ctrcraft.sources.workspace import stored

MIN_COSINE = 0.9
TARGET_RECALL = 0.98

# Vectors that the codebooks are fitted on, and further ones whose links are looked up among
# all vectors to choose the number of visited cells.
SAMPLE, ASKED = 6_000, 4_000
# Vectors that a cell should hold on average, and the largest codebook.
PER_CELL, MAX_CODES = 16, 512
MAX_VISITS = 16
# Vectors whose similar ones are looked up at once when recall is measured.
ASKED_AT_ONCE = 256


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``codes`` clusters of ``points``, by Lloyd's method from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=codes)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)[None, :]


def nearest_cells(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of every vector, nearest first.

    A cell is a pair of codes, one for each half, at the sum of both distances. With the codes
    of each half in order, the cells that a traversal can reach within v steps are those with
    (a + 1) * (b + 1) <= v, so only their sums are compared.
    """
    half = units.shape[1] // 2
    near, order = [], []
    for part, book in zip((units[:, :half], units[:, half:]), books, strict=True):
        d = distances(part, book)
        best = np.argsort(d, axis=1, kind="stable")[:, :visits]
        near.append(np.take_along_axis(d, best, axis=1))
        order.append(best)
    a, b = np.divmod(np.arange(near[0].shape[1] * near[1].shape[1]), near[1].shape[1])
    within = (a + 1) * (b + 1) <= visits
    a, b = a[within], b[within]
    first = np.argsort(near[0][:, a] + near[1][:, b], axis=1, kind="stable")[:, :visits]
    return np.take_along_axis(order[0][:, a] * len(books[1]) + order[1][:, b], first, axis=1).astype(np.int64)


def meetings(units: np.ndarray, asked: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float) -> np.ndarray:
    """For each vector of ``asked``, how many similar ones of ``units`` it meets first with 1, 2, ... visited cells.

    The last column counts those that it doesn't meet within ``MAX_VISITS`` cells.
    """
    cells, wanted = nearest_cells(units, books, MAX_VISITS), nearest_cells(asked, books, MAX_VISITS)
    visits = np.arange(cells.shape[1])
    place = np.full(len(books[0]) * len(books[1]), len(visits))
    counts = np.zeros((len(asked), len(visits) + 1), np.int64)
    for at in range(0, len(asked), ASKED_AT_ONCE):
        similar = asked[at : at + ASKED_AT_ONCE] @ units.T >= cosine
        for q in np.flatnonzero(similar.any(axis=1)):
            place[wanted[at + q]] = visits
            first = np.maximum(place[cells[similar[q]]], visits).min(axis=1)
            place[wanted[at + q]] = len(visits)
            counts[at + q] = np.bincount(first, minlength=len(visits) + 1)
    return counts


def visits_needed(counts: np.ndarray, recall: float) -> int | None:
    """Fewest visited cells that give the wanted recall by the counts of :func:`meetings`, or None if none do.

    The recall holds for the mean over links, over vectors and over groups, so that neither
    large nor small groups decide alone. A vector with n links counts as 1 / (n + 1) of a group.
    """
    counts = counts[counts.sum(axis=1) > 0]
    if not len(counts):
        return counts.shape[1] - 1
    links = counts.sum(axis=1)
    met = counts[:, :-1].cumsum(axis=1) / links[:, None]
    least = np.min([np.average(met, axis=0, weights=w) for w in (links, np.ones(len(links)), 1 / (links + 1))], axis=0)
    # The margin covers the rounding of means.
    enough = np.flatnonzero(least >= recall - 1e-9)
    return int(enough[0]) + 1 if len(enough) else None


def all_meetings(vectors: DataFrame, asked: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float) -> np.ndarray:
    """The counts of :func:`meetings` of ``asked`` with all other ``vectors``, which hold them too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(meetings(_units(batch["embedding"]), asked, books, cosine) for batch in batches if len(batch))
        if isinstance(counts, np.ndarray):
            row, visits = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, visits, counts[row, visits])], ["row", "visits", "n"])

    found = vectors.select("embedding").mapInArrow(count, "row long, visits long, n long").groupBy("row", "visits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(asked), min(MAX_VISITS, len(books[0]) * len(books[1])) + 1), np.int64)
    counts[found["row"].to_numpy(), found["visits"].to_numpy()] = found["n"].to_numpy()
    # A vector always meets itself.
    counts[:, 0] = np.maximum(counts[:, 0] - 1, 0)
    return counts


def fitted(vectors: DataFrame, units: np.ndarray, codes: int, cosine: float, recall: float) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Codebooks of ``codes`` codes at most, and the number of cells to visit for the wanted recall.

    ``units`` is a sample of ``vectors``. Where the nearest cells don't give the recall,
    codebooks get coarser. With one code each, all vectors meet.
    """
    half = units.shape[1] // 2
    while True:
        books = (codebook(units[:SAMPLE, :half], codes), codebook(units[:SAMPLE, half:], codes))
        visits = visits_needed(all_meetings(vectors, units[-ASKED:], books, cosine), recall)
        if visits:
            return books, visits
        codes //= 2


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    x = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    # Scaled first, so that squares of very large or small components stay in range.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _links(vectors: DataFrame, n: int, cosine: float, recall: float) -> DataFrame:
    """Links between ``n`` different ``vectors`` (id, weight, embedding) of one length, as :func:`linked_pairs` gives them."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE + ASKED).select("embedding").toArrow()["embedding"]
    units = _units(sample)
    codes = min(MAX_CODES, len(units[:SAMPLE]), math.ceil(math.sqrt(n / PER_CELL)) + 1)
    books, visits = fitted(vectors, units, codes, cosine, recall)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = nearest_cells(_units(batch["embedding"]), books, visits)
                ids = np.repeat(batch["id"].to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.ravel())], ["id", "bucket"])

    def compare(items: pa.Table):
        x = _units(items["embedding"])
        return lambda a, b: x[a] @ x[b].T >= cosine

    members = stored(vectors.mapInArrow(cells, "id long, bucket long"))
    buckets = shared_buckets(members.withColumn("size", F.lit(1)))
    return stored(linked_pairs(vectors.select("id", "weight", "embedding").join(buckets, "id"), compare))


def similar_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is ``cosine`` or more. Each
    half of a vector has a codebook of its own, and the pairs of codes form a grid of cells. A
    vector visits its nearest cells and is compared with all that visit one of them. How many
    cells give the wanted recall is measured on ``ASKED`` vectors, compared with all others.
    Codebooks are fitted on ``SAMPLE`` vectors at most, chosen by a hash; all vectors are indexed. Equal vectors are compared once and count
    by their number. Vectors that are null, all zero, or hold a null, an infinity or a NaN
    link with nothing. Vectors of different lengths aren't compared, and each length has an
    index of its own. ``kept`` is true for the smallest id of each group.
    """
    spark = vectors.sparkSession
    usable = F.size("embedding") > 0
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).distinct()
    classes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")))
    links = spark.createDataFrame([], "id long, links long, root long")
    lengths = classes.groupBy(F.size("embedding").alias("length")).count().where("count > 1").collect()
    for length, n in sorted(lengths):
        links = links.union(_links(classes.where(F.size("embedding") == length), n, cosine, recall))
    groups = components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.join(found, "embedding").select(F.col("vec_id").alias("id"), "n_links", "component_id")
    return vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def similar_embeddings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
