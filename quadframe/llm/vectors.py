"""Near copies among embedding vectors, by tiles of quantised products.

The distinct vectors are dealt into blocks, and every pair of blocks forms a
tile that one task compares. Unit vectors are rounded to 8-bit numbers. What
rounding takes from a vector has a known length, so the product of two rounded
vectors bounds their cosine rigorously. Only pairs that the bounds leave open
are computed again in double precision, inside the task. A tile returns counts
and one link per vector that ties its group together, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import stored
from quadframe.llm.components import connected_components

LEAST_COSINE = 0.9
#: At least this many blocks, so that their tiles occupy a cluster, and more
#: once a block would exceed BLOCK_ROWS or BLOCK_BYTES.
LEAST_BLOCKS = 10
BLOCK_ROWS = 32768
BLOCK_BYTES = 2**25
#: Rows and columns of a product computed at once.
TILE_ROWS, TILE_COLUMNS = 1024, 8192
#: Rows whose certain links are listed at once.
SURE_ROWS = 32
#: Sums of so many products of 8-bit numbers are exact in single precision.
EXACT_TERMS = 1024


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, the scale of each, and
    the length of what rounding took from it."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    codes = np.rint(units / scale).astype(np.int8)
    lost = np.linalg.norm(units - codes * scale, axis=1)
    return codes, scale[:, 0], lost * (1 + 1e-9) + 1e-12


def _code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = range(0, a.shape[1], EXACT_TERMS)
    terms = (a[:, i : i + EXACT_TERMS].astype(np.float32) @ b[:, i : i + EXACT_TERMS].astype(np.float32).T for i in parts)
    return sum(terms, np.float32(0)) if len(parts) == 1 else sum((t.astype(np.float64) for t in terms), np.float64(0))


def tile_links(a: np.ndarray, b: np.ndarray, least: float, within: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of all pairs whose cosine reaches ``least``.

    The bounds settle most pairs either way, and the rest are computed in double
    precision. If ``within``, ``a`` and ``b`` are the same rows, and pairs whose
    first place is larger may be left out."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    for i in range(0, len(a), TILE_ROWS):
        for j in range(0, len(b), TILE_COLUMNS):
            if within and j + TILE_COLUMNS <= i:
                continue
            rows, cols = slice(i, i + TILE_ROWS), slice(j, j + TILE_COLUMNS)
            # |cos - sa sb (qa . qb)| <= ea + (1 + ea) eb; the bound below takes the block's largest ea.
            worst = ea[rows].max()
            off = 1e-6 + worst + (1 + worst) * eb[cols]
            scaled = _code_products(qa[rows], qb[cols]) * sa[rows, None].astype(np.float32)
            sure = scaled >= ((least + off) / sb[cols]).astype(np.float32)
            for k in range(0, len(sure), SURE_ROWS):
                x, y = np.nonzero(sure[k : k + SURE_ROWS])
                yield x + i + k, y + j
            x, y = np.nonzero((scaled >= ((least - off) / sb[cols]).astype(np.float32)) & ~sure)
            for k in range(0, len(x), TILE_COLUMNS):
                p, q = x[k : k + TILE_COLUMNS] + i, y[k : k + TILE_COLUMNS] + j
                close = np.einsum("ij,ij->i", a[p], b[q]) >= least
                yield p[close], q[close]


def _roots(parent: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The place that each of ``places`` leads to; later searches go there at once."""
    at = parent[places]
    while (parent[at] != at).any():
        at = parent[at]
    parent[places] = at
    return at


def _join(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of ``x`` and ``y`` pair by pair. A group's smallest place leads it."""
    while len(x):
        x, y = _roots(parent, x), _roots(parent, y)
        apart = x != y
        x, y = x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def tile_groups(data: np.ndarray, copies: np.ndarray, left: int, start: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """How often each row of ``data`` is linked between its first ``left`` rows and
    those from ``start`` on, and the smallest row that these links connect it with.

    Links are counted and joined as they are found and never kept, so memory
    doesn't grow with their number."""
    n_links, parent = np.zeros(len(data), dtype=np.int64), np.arange(len(data))
    for x, y in tile_links(data[:left], data[start:], least, within=start == 0):
        y = y + start
        once = x < y
        x, y = x[once], y[once]
        np.add.at(n_links, x, copies[y])
        np.add.at(n_links, y, copies[x])
        _join(parent, x, y)
    return n_links, _roots(parent, np.arange(len(data)))


def link_near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links among all rows of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if the cosine between them is at least
    ``least_cosine``. Returns one row per row: ``vec_id``; ``n_links``, the
    other vectors linked directly; ``component_id``, the smallest id that links
    reach; and ``kept``, whether that is the row's own id.

    A vector that is NULL, empty or zero, or that holds NULL or a non-finite
    number, is linked with nothing, as are vectors of different lengths. Equal
    vectors are compared once and count as often as they occur. An empty table
    gives an empty result; other columns are ignored.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    number = np.float32 if vectors.schema["embedding"].dataType.elementType.simpleString() == "float" else np.float64

    def keyed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys, raw = [], []
            for v in part["embedding"]:
                v = np.asarray(v if v is not None else [], dtype=np.float64)
                good = len(v) > 0 and np.isfinite(v).all() and v.any()
                raw.append((v + 0.0).astype(number).tobytes() if good else None)
                keys.append(hashlib.blake2b(raw[-1], digest_size=16).digest() if good else None)
            yield pd.DataFrame({"vec_id": part["vec_id"], "node": keys, "vector": raw})

    rows = stored(vectors.select("vec_id", "embedding").mapInPandas(keyed, f"vec_id {id_type}, node binary, vector binary"), "vectors")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = stored(nodes, "distinct-vectors")
    n_nodes, widest = nodes.agg(F.count("*"), F.coalesce(F.max(F.length("vector")), F.lit(1))).first()
    n_blocks = max(LEAST_BLOCKS, -(-n_nodes // min(BLOCK_ROWS, max(1, BLOCK_BYTES // widest))))
    block = F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
    tiles = nodes.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(
        "node", "vector", "copies", "block", F.length("vector").alias("width"),
        F.least("block", "other").alias("tile_row"), F.greatest("block", "other").alias("tile_column"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("block", kind="stable").reset_index(drop=True)
        data = np.frombuffer(b"".join(tile["vector"]), dtype=number).reshape(len(tile), -1)
        left = int((tile["block"] == tile["tile_row"]).sum())
        same = tile["tile_row"].iat[0] == tile["tile_column"].iat[0]
        start = 0 if same else left
        if not left or start == len(tile):
            return pd.DataFrame({"node": [], "n_links": [], "tied": []})
        n_links, tied = tile_groups(data, tile["copies"].to_numpy(), left, start, least_cosine)
        found = n_links > 0
        return pd.DataFrame({"node": tile["node"][found], "n_links": n_links[found], "tied": tile["node"].to_numpy()[tied[found]]})

    found = stored(tiles.groupBy("width", "tile_row", "tile_column").applyInPandas(compare, "node binary, n_links long, tied binary"), "tile-links")
    groups = connected_components(found.select("node", "tied"))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = nodes.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    marked = rows.select("vec_id", "node").join(placed, "node", "left")
    smallest = marked.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component_id = F.coalesce("smallest", "vec_id")
    return marked.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept"))
