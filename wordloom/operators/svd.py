"""Truncated SVD of a sparse document-term matrix held as packed rows.

The matrix A (N documents x n terms) stays distributed as rows
``(doc_id, term_ids, weights)``. Only n-by-b blocks (bounded by the
vocabulary size times the block width) live on the driver:

* :func:`gram_product` is one distributed pass computing ``AᵀA·X`` for a
  block X: every task multiplies its rows by X and back with NumPy, and the
  n x b partial products are summed per chunk of terms;
* :func:`block_lanczos` grows an orthonormal Krylov basis of AᵀA one block
  per pass, with full re-orthogonalisation, until the top-k Ritz pairs have
  converged (or the basis spans the whole column space, which is exact);
* :func:`tsqr_r` is one more pass giving the R factor of ``A·V`` by
  tall-skinny QR, so singular values are computed from A itself rather than
  from AᵀA, and exact zeros come out as (near) zero;
* U = A·V·diag(1/σ) is a lazy DataFrame computed row by row.

Signs are fixed so that each column of V has its largest-magnitude entry
positive (ties to the smaller term id), with U flipped to match.
"""

from __future__ import annotations

from dataclasses import dataclass

import logging
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target size of one partial-product chunk sent through the shuffle.
CHUNK_BYTES = 1 << 20
# Matrix rows multiplied at once inside a task; more rows share fewer of their columns.
STEP_ROWS = 32
# Terms with the smallest ids, the most frequent ones, are in most documents: their
# columns are multiplied as they stand, for more rows at once.
HEAD_TERMS = 2048
HEAD_ROWS = 256
RANK_TOL = 1e-9

log = logging.getLogger(__name__)


def _entries(batch: pa.RecordBatch):
    """Document ids of a batch of packed rows, where each row begins, and all columns and values."""
    ids = batch.column(batch.schema.get_field_index("term_ids"))
    ws = batch.column(batch.schema.get_field_index("weights"))
    docs = batch.column(batch.schema.get_field_index("doc_id")).to_numpy(zero_copy_only=False)
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cols = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    vals = ws.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return docs, np.concatenate([[0], np.cumsum(lengths)]), cols, vals


def _dense(n_rows: int, rows: np.ndarray, cols: np.ndarray, vals: np.ndarray):
    """The columns that occur, and dense rows of these alone."""
    used, place = np.unique(cols, return_inverse=True)
    block = np.zeros((n_rows, len(used)))
    block[rows, place] = vals
    return used, block


def _dense_blocks(batch: pa.RecordBatch):
    """Yield (doc_ids, columns, dense rows) for slices of a batch of packed rows.

    The dense rows hold only the columns that occur in the slice, so products
    run as BLAS matrix multiplications over far fewer columns than there are
    terms.
    """
    docs, offsets, cols, vals = _entries(batch)
    for s in range(0, len(docs), STEP_ROWS):
        e = min(len(docs), s + STEP_ROWS)
        lo, hi = offsets[s], offsets[e]
        yield docs[s:e], *_dense(e - s, np.repeat(np.arange(e - s), np.diff(offsets[s:e + 1])), cols[lo:hi], vals[lo:hi])


def _add_gram(z: np.ndarray, batch: pa.RecordBatch, x: np.ndarray) -> None:
    """Add ``AᵀA·x`` for the rows of a batch to ``z``.

    Only rare terms have their rows of x and z fetched for each few documents, which
    would otherwise take most of the time.
    """
    docs, offsets, cols, vals = _entries(batch)
    head = min(HEAD_TERMS, len(x))
    for s in range(0, len(docs), HEAD_ROWS):
        e = min(len(docs), s + HEAD_ROWS)
        rows = np.repeat(np.arange(e - s), np.diff(offsets[s:e + 1]))
        c, v = cols[offsets[s]:offsets[e]], vals[offsets[s]:offsets[e]]
        common = c < head
        a = np.zeros((e - s, head))
        a[rows[common], c[common]] = v[common]
        y = a @ x[:head]
        rows, c, v = rows[~common], c[~common], v[~common]
        for p in range(0, e - s, STEP_ROWS):
            q = min(e - s, p + STEP_ROWS)
            lo, hi = np.searchsorted(rows, [p, q])
            used, rare = _dense(q - p, rows[lo:hi] - p, c[lo:hi], v[lo:hi])
            y[p:q] += rare @ x[used]
            # These rows are complete now.
            z[used] += rare.T @ y[p:q]
        z[:head] += a.T @ y


def _gram_partials(bx, n: int, chunk_rows: int):
    def run(batches):
        x = bx.value
        z = None
        for batch in batches:
            if z is None and batch.num_rows:
                z = np.zeros((n, x.shape[1]))
            _add_gram(z, batch, x)
        if z is None:
            return
        for c in range(0, n, chunk_rows):
            block = z[c:c + chunk_rows]
            if np.any(block):
                yield pa.RecordBatch.from_pydict(
                    {"chunk": [c // chunk_rows], "data": [block.tobytes()]},
                    schema=pa.schema([("chunk", pa.int32()), ("data", pa.large_binary())]),
                )

    return run


def _sum_chunks(pdf):
    import pandas as pd

    total = None
    for buf in pdf["data"]:
        a = np.frombuffer(buf, dtype=np.float64)
        total = a.copy() if total is None else total + a
    return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "data": [total.tobytes()]})


def _fan(matrix: DataFrame) -> int:
    """About the square root of the number of partitions."""
    return max(1, int(np.ceil(np.sqrt(matrix.rdd.getNumPartitions()))))


def gram_product(spark: SparkSession, matrix: DataFrame, x: np.ndarray) -> np.ndarray:
    """``AᵀA·x`` for an n x b block ``x``, in one pass over the rows of A.

    The tasks' partial products are summed in two levels: first within groups
    of about √P tasks, then across groups, so no group holds more than √P chunks.
    """
    n, b = x.shape
    chunk_rows = max(1, CHUNK_BYTES // (8 * b))
    bx = spark.sparkContext.broadcast(np.ascontiguousarray(x))
    try:
        parts = matrix.select("doc_id", "term_ids", "weights").mapInArrow(
            _gram_partials(bx, n, chunk_rows), "chunk int, data binary"
        )
        parts = (
            parts.withColumn("g", F.spark_partition_id() % _fan(matrix))
            .groupBy("chunk", "g").applyInPandas(_sum_chunks, "chunk int, data binary")
            .groupBy("chunk").applyInPandas(_sum_chunks, "chunk int, data binary")
        )
        z = np.zeros((n, b))
        table = parts.toArrow()
        chunks = table.column("chunk").to_pylist()
        datas = table.column("data")
        for i, chunk in enumerate(chunks):
            c = chunk * chunk_rows
            block = np.frombuffer(datas[i].as_buffer(), dtype=np.float64).reshape(-1, b)
            z[c:c + block.shape[0]] += block
        return z
    finally:
        bx.unpersist()


def _tsqr_partials(bv):
    def run(batches):
        v = bv.value
        blocks = []
        for batch in batches:
            for _, used, a in _dense_blocks(batch):
                blocks.append(a @ v[used])
                if sum(bl.shape[0] for bl in blocks) > 4 * v.shape[1] + 1024:
                    blocks = [np.linalg.qr(np.vstack(blocks), mode="r")]
        if blocks:
            r = np.linalg.qr(np.vstack(blocks), mode="r")
            yield pa.RecordBatch.from_pydict(
                {"rows": [r.shape[0]], "data": [np.ascontiguousarray(r).tobytes()]},
                schema=pa.schema([("rows", pa.int32()), ("data", pa.large_binary())]),
            )

    return run


def _stack_r(k: int):
    def run(pdf):
        import pandas as pd

        blocks = [np.frombuffer(b, dtype=np.float64).reshape(int(n), k) for n, b in zip(pdf["rows"], pdf["data"])]
        r = np.linalg.qr(np.vstack(blocks), mode="r")
        return pd.DataFrame({"rows": [r.shape[0]], "data": [np.ascontiguousarray(r).tobytes()]})

    return run


def tsqr_r(spark: SparkSession, matrix: DataFrame, v: np.ndarray) -> np.ndarray:
    """R factor of ``A·v`` by tall-skinny QR: each task reduces its rows to
    a k x k triangle, the triangles are combined in groups of about √P, and the
    driver stacks what remains."""
    k = v.shape[1]
    bv = spark.sparkContext.broadcast(np.ascontiguousarray(v))
    try:
        parts = matrix.select("doc_id", "term_ids", "weights").mapInArrow(_tsqr_partials(bv), "rows int, data binary")
        parts = parts.withColumn("g", F.spark_partition_id() % _fan(matrix)).groupBy("g").applyInPandas(
            _stack_r(k), "rows int, data binary")
        stack = [np.frombuffer(r.data, dtype=np.float64).reshape(r.rows, k) for r in parts.toLocalIterator()]
    finally:
        bv.unpersist()
    if not stack:
        return np.zeros((0, k))
    return np.linalg.qr(np.vstack(stack), mode="r")


def _orthonormal(block: np.ndarray, basis: list[np.ndarray], drop_tol: float) -> np.ndarray:
    """Orthonormalise ``block`` against ``basis`` (classical Gram–Schmidt
    applied twice) and itself, dropping directions already spanned; the kept
    directions are projected once more and re-orthonormalised, so the basis
    stays orthogonal to rounding even when most of the block cancels."""
    for _ in range(2):
        for q in basis:
            block = block - q @ (q.T @ block)
    if block.shape[1] == 0:
        return block
    qm, r = np.linalg.qr(block)
    qm = qm[:, np.abs(np.diag(r)) > drop_tol]
    if qm.shape[1] and basis:
        for q in basis:
            qm = qm - q @ (q.T @ qm)
        qm, _ = np.linalg.qr(qm)
    return qm


@dataclass
class SvdResult:
    sigma: np.ndarray  # k'
    v: np.ndarray  # n x k'
    passes: int
    converged: bool


def _fix_signs(v: np.ndarray) -> np.ndarray:
    idx = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[idx, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return v * signs


def _finish(spark, matrix, v_cand: np.ndarray, k: int, passes: int, converged: bool) -> SvdResult:
    """Singular values from the R factor of A·V (accurate down to zero), the
    rank cut, and the sign rule."""
    if v_cand.shape[1] == 0:
        return SvdResult(np.zeros(0), np.zeros((v_cand.shape[0], 0)), passes, converged)
    r = tsqr_r(spark, matrix, v_cand)
    if r.shape[0] < v_cand.shape[1]:
        r = np.vstack([r, np.zeros((v_cand.shape[1] - r.shape[0], v_cand.shape[1]))])
    _, s, wt = np.linalg.svd(r)
    v = v_cand @ wt.T
    if len(s) == 0 or s[0] == 0:
        return SvdResult(np.zeros(0), np.zeros((v_cand.shape[0], 0)), passes + 1, converged)
    rank = int(np.sum(s > RANK_TOL * s[0]))
    kk = min(k, rank)
    return SvdResult(s[:kk], _fix_signs(v[:, :kk]), passes + 1, converged)


def block_lanczos(spark: SparkSession, matrix: DataFrame, n: int, k: int, block: int | None = None,
                  tol: float = 1e-8, seed: int = 0, basis_blocks: int = 16) -> SvdResult:
    """Top-k right singular vectors and values of A by block Krylov iteration
    on AᵀA with Rayleigh–Ritz extraction.

    Stops when every wanted Ritz pair has residual ``‖AᵀA·v − θ·v‖ ≤ tol·θ₁``
    or when the basis spans all of A's column space (then the result is
    exact up to rounding), however many passes that takes. A basis that would
    exceed ``basis_blocks`` blocks is reduced to its leading Ritz vectors first.
    The final singular values come from A itself (:func:`tsqr_r`), so they are
    accurate well below ``tol``.
    """
    if n == 0 or k <= 0:
        return SvdResult(np.zeros(0), np.zeros((n, 0)), 0, True)
    rng = np.random.default_rng(seed)
    b = min(n, block or max(2 * k, 32))
    q = np.zeros((n, 0))
    zall = np.zeros((n, 0))
    t = np.zeros((0, 0))
    nxt = _orthonormal(rng.standard_normal((n, b)), [], 1e-12)
    passes = 0
    converged = False
    want = min(k, n)
    w = np.zeros((0, 0))
    while True:
        t0 = time.time()
        z = gram_product(spark, matrix, nxt)
        t1 = time.time()
        passes += 1
        # Extend the projected matrix T = Qᵀ·AᵀA·Q by the new block only.
        cross = q.T @ z
        corner = nxt.T @ z
        t = np.block([[t, cross], [cross.T, (corner + corner.T) / 2]])
        q = np.hstack([q, nxt])
        zall = np.hstack([zall, z])
        theta, w = np.linalg.eigh(t)
        order = np.argsort(theta)[::-1]
        theta, w = theta[order], w[:, order]
        top = theta[0] if len(theta) else 0.0
        if top <= 0:
            converged = True
            break
        m = min(want, q.shape[1])
        resid = np.linalg.norm(zall @ w[:, :m] - (q @ w[:, :m]) * theta[:m], axis=0)
        significant = theta[:m] > RANK_TOL**2 * top
        log.info("svd pass %d: basis %d, worst residual %.3g (pass %.1fs, driver %.1fs)", passes, q.shape[1],
                 float(np.max(resid[significant]) / top) if np.any(significant) else 0.0, t1 - t0, time.time() - t1)
        if q.shape[1] >= want and np.all(resid[significant] <= tol * top):
            converged = True
            break
        if q.shape[1] >= n:
            converged = True
            break
        nxt = _orthonormal(z, [q], 1e-10 * np.sqrt(top))
        if nxt.shape[1] == 0:
            converged = True
            break
        if q.shape[1] + nxt.shape[1] > max(basis_blocks * b, 2 * want + 2 * b):
            kept = w[:, :want + b]
            q, zall, t = q @ kept, zall @ kept, np.diag(theta[:want + b])
            w = np.eye(t.shape[0])
    m = min(want, q.shape[1])
    return _finish(spark, matrix, q @ w[:, :m], k, passes, converged)


def randomized_svd(spark: SparkSession, matrix: DataFrame, n: int, k: int, oversample: int = 30,
                   power_iters: int = 4, seed: int = 0) -> SvdResult:
    """Randomised subspace iteration (Halko, Martinsson and Tropp): a fixed
    number of passes, ``power_iters`` + 2, whatever the spectrum."""
    if n == 0 or k <= 0:
        return SvdResult(np.zeros(0), np.zeros((n, 0)), 0, True)
    rng = np.random.default_rng(seed)
    b = min(n, k + oversample)
    q = _orthonormal(rng.standard_normal((n, b)), [], 1e-12)
    passes = 0
    for _ in range(power_iters):
        z = gram_product(spark, matrix, q)
        passes += 1
        q = _orthonormal(z, [], 1e-12 * max(1.0, float(np.abs(z).max())))
        if q.shape[1] == 0:
            break
    return _finish(spark, matrix, q, k, passes, False)


def _u_rows(bv, bs):
    def run(batches):
        v = bv.value
        s = bs.value
        inv = np.where(s > 0, 1.0 / np.where(s > 0, s, 1.0), 0.0)
        k = v.shape[1]
        for batch in batches:
            for docs, used, a in _dense_blocks(batch):
                u = (a @ v[used]) * inv
                offsets = pa.array(np.arange(len(docs) + 1, dtype=np.int32) * k)
                col = pa.ListArray.from_arrays(offsets, pa.array(u.ravel(), type=pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(docs, type=pa.int64()), col], names=["doc_id", "u"])

    return run


def u_factor(spark: SparkSession, matrix: DataFrame, result: SvdResult) -> DataFrame:
    """U = A·V·diag(1/σ) as rows (doc_id, u); zero rows of A give zero vectors."""
    bv = spark.sparkContext.broadcast(np.ascontiguousarray(result.v))
    bs = spark.sparkContext.broadcast(np.ascontiguousarray(result.sigma))
    return matrix.select("doc_id", "term_ids", "weights").mapInArrow(_u_rows(bv, bs), "doc_id long, u array<double>")


def v_factor(spark: SparkSession, result: SvdResult) -> DataFrame:
    """V as rows (term_id, v), built from the driver's n x k' array."""
    n, k = result.v.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * k)
    v = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(result.v, dtype=np.float64).ravel()))
    return spark.createDataFrame(
        pa.table({"term_id": pa.array(np.arange(n, dtype=np.int32)), "v": v}), "term_id int, v array<double>")


def sigma_table(spark: SparkSession, result: SvdResult) -> DataFrame:
    """Singular values as rows (concept, sigma), largest first."""
    sigma = np.asarray(result.sigma, dtype=np.float64)
    return spark.createDataFrame(
        pa.table({"concept": pa.array(np.arange(len(sigma), dtype=np.int32)), "sigma": pa.array(sigma)}),
        "concept int, sigma double")
