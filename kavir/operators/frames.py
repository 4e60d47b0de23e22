"""Colour frames: annotations, texture and edge features per pixel, and players found by clustering.

A frame is one row ``image_id, width, height, pixels`` with red, green and blue of each pixel, row
after row from the top. Frames are independent and bounded, so each is worked on as a whole, with
NumPy, in the task that read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frame in which annotation polygons are drawn.
DRAWN_WIDTH, DRAWN_HEIGHT = 1920, 1080
#: Distances to the eight neighbours, in circular order.
RING = [(-1, -1), (-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1)]
#: Wave lengths in pixels and number of directions of the Gabor filters, and their half width.
GABOR_WAVES, GABOR_TURNS, GABOR_REACH = (2.0, 3.0, 4.0, 6.0), 4, 4

PIXEL_FEATURES = (
    "image_id long, y int, x int, red int, green int, blue int, local_pattern int, "
    "sobel double, laplacian double, gabor array<double>"
)

CLUSTERS = 5
#: Colours this close to the ground's (of 441), or within four deviations, are ground too.
GROUND_RADIUS = 30.0
#: Shares of a frame's pixels that a player covers.
PLAYER_SHARE = (0.001, 0.06)
#: Regions whose centres are closer than this share of the frame's height are one player.
MERGE_SHARE = 0.08

PLAYERS = (
    "image_id long, players long, predicted_pixels long, truth_pixels long, intersection long, "
    "iou double, dice double, width int, height int, mask binary"
)


def readable() -> Column:
    """Whether a frame has exactly width x height x 3 values from 0 to 255."""
    n = F.col("width").cast("long") * F.col("height") * 3
    valid = F.forall("pixels", lambda v: v.isNotNull() & v.between(0, 255))
    return F.coalesce((F.col("width") > 0) & (F.col("height") > 0) & (F.size("pixels") == n) & valid, F.lit(False))


def with_annotations(frames: DataFrame, annotations: DataFrame) -> DataFrame:
    """``frames`` with the list of their annotations by id; an empty list if there are none."""
    entry = F.struct("annotation_id", "category", "segmentation")
    drawn = annotations.groupBy("image_id").agg(F.array_sort(F.collect_list(entry)).alias("annotations"))
    none = F.array().cast(drawn.schema["annotations"].dataType)
    return frames.join(drawn, "image_id", "left").withColumn("annotations", F.coalesce("annotations", none))


def _frames(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each frame of a batch as ``(image_id, height x width x 3 array)``."""
    columns = [batch.column(c).to_pylist() for c in ("image_id", "width", "height")]
    for i, (image_id, width, height) in enumerate(zip(*columns)):
        yield image_id, batch.column("pixels")[i].values.to_numpy(zero_copy_only=False).reshape(height, width, 3)


def _shifted(values: np.ndarray, reach: int, dy: int, dx: int) -> np.ndarray:
    """Each pixel's neighbour at ``(dy, dx)``, from an array padded by ``reach``."""
    height, width = values.shape[0] - 2 * reach, values.shape[1] - 2 * reach
    return values[reach + dy: reach + dy + height, reach + dx: reach + dx + width]


def filtered(grey: np.ndarray, kernels: np.ndarray) -> np.ndarray:
    """Responses of each pixel to square ``kernels`` (last axis); edges repeat the border pixels."""
    reach = kernels.shape[1] // 2
    padded = np.pad(grey, reach, mode="edge")
    steps = range(-reach, reach + 1)
    around = np.stack([_shifted(padded, reach, dy, dx) for dy in steps for dx in steps], axis=-1)
    return around @ kernels.reshape(len(kernels), -1).T


def gabor_kernels() -> np.ndarray:
    """Cosine waves under a Gaussian, one per wave length and direction; even ground gives 0."""
    y, x = np.mgrid[-GABOR_REACH: GABOR_REACH + 1, -GABOR_REACH: GABOR_REACH + 1]
    kernels = []
    for wave in GABOR_WAVES:
        bell = np.exp(-(x**2 + y**2) / (2 * (wave / 2) ** 2))
        for angle in np.arange(GABOR_TURNS) * np.pi / GABOR_TURNS:
            kernel = bell * np.cos(2 * np.pi * (x * np.cos(angle) + y * np.sin(angle)) / wave)
            kernels.append(kernel - bell * kernel.sum() / bell.sum())
    return np.array(kernels)


EDGE_KERNELS = np.array([
    [[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]],  # Sobel, across
    [[-1, -2, -1], [0, 0, 0], [1, 2, 1]],  # Sobel, down
    [[0, 1, 0], [1, -4, 1], [0, 1, 0]],  # Laplacian
], float)


def local_patterns(grey: np.ndarray) -> np.ndarray:
    """Rotation-invariant uniform binary patterns.

    The number of neighbours at least as bright as the pixel, if they adjoin each other on the
    ring around it; 9 otherwise.
    """
    padded = np.pad(grey, 1, mode="edge")
    bright = np.stack([_shifted(padded, 1, dy, dx) >= grey for dy, dx in RING])
    changes = (bright != np.roll(bright, 1, axis=0)).sum(axis=0)
    return np.where(changes <= 2, bright.sum(axis=0), 9)


def pixel_features(frames: DataFrame) -> DataFrame:
    """Colour, position, local binary pattern, edges and 16 Gabor responses of every pixel."""
    gabor = gabor_kernels()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PIXEL_FEATURES.split(", ")]
        for batch in batches:
            for image_id, frame in _frames(batch):
                grey = frame @ np.array([0.299, 0.587, 0.114])
                y, x = np.indices(grey.shape, np.int32)
                across, down, laplacian = np.moveaxis(filtered(grey, EDGE_KERNELS), -1, 0)
                waves = filtered(grey, gabor)
                flat = [y, x, *np.moveaxis(frame, -1, 0), local_patterns(grey), np.hypot(across, down), laplacian]
                types = [pa.int32()] * 6 + [pa.float64()] * 2
                columns = [pa.array(np.full(grey.size, image_id))] + [pa.array(c.ravel(), t, safe=False) for c, t in zip(flat, types)]
                columns.append(pa.FixedSizeListArray.from_arrays(waves.ravel(), len(gabor)).cast(pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    return frames.filter(readable()).select("image_id", "width", "height", "pixels").mapInArrow(describe, PIXEL_FEATURES)


def foreground(frame: np.ndarray) -> np.ndarray:
    """Which pixels don't have the colour of the ground, by k-means over the frame's colours.

    The first centre is the median colour, each further one the colour farthest from those before.
    The largest cluster is the ground, along with clusters that differ from it as little as its own
    pixels do.
    """
    colours, where, weight = np.unique(frame.reshape(-1, 3), axis=0, return_inverse=True, return_counts=True)
    centres = [np.median(frame.reshape(-1, 3), axis=0)]
    far = np.linalg.norm(colours - centres[0], axis=1)
    while len(centres) < CLUSTERS and far.max() > 0:
        centres.append(colours[far.argmax()].astype(float))
        far = np.minimum(far, np.linalg.norm(colours - centres[-1], axis=1))
    centres = np.array(centres)
    nearest = None
    for _ in range(20):
        distance = np.linalg.norm(colours[:, None] - centres, axis=2)
        if nearest is not None and (distance.argmin(axis=1) == nearest).all():
            break
        nearest = distance.argmin(axis=1)
        total = np.bincount(nearest, weight, len(centres))
        sums = np.stack([np.bincount(nearest, weight * colours[:, c], len(centres)) for c in range(3)], axis=1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres)
    ground = np.bincount(nearest, weight, len(centres)).argmax()
    own = nearest == ground
    spread = np.sqrt(np.average(np.linalg.norm(colours[own] - centres[ground], axis=1) ** 2, weights=weight[own]))
    apart = np.linalg.norm(centres - centres[ground], axis=1) > max(GROUND_RADIUS, 4 * spread)
    return apart[nearest][where.ravel()].reshape(frame.shape[:2])


def regions(mask: np.ndarray) -> list[np.ndarray]:
    """The connected regions of a mask as arrays of ``(y, x)``; pixels connect at their sides."""
    left, found = set(zip(*(c.tolist() for c in np.nonzero(mask)))), []
    while left:
        edge = [left.pop()]
        region = []
        while edge:
            y, x = edge.pop()
            region.append((y, x))
            for near in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                if near in left:
                    left.remove(near)
                    edge.append(near)
        found.append(np.array(region))
    return found


def find_players(frame: np.ndarray) -> list[np.ndarray]:
    """The pixels of each player: regions of a player's size, those close together merged."""
    low, high = (share * frame.shape[0] * frame.shape[1] for share in PLAYER_SHARE)
    players = [r for r in regions(foreground(frame)) if low <= len(r) <= high]
    merged: list[list[np.ndarray]] = []
    for region in players:
        centre = region.mean(axis=0)
        reach = MERGE_SHARE * frame.shape[0]
        near = [g for g in merged if any(np.linalg.norm(r.mean(axis=0) - centre) < reach for r in g)]
        merged = [g for g in merged if not any(g is n for n in near)] + [[region, *(r for g in near for r in g)]]
    return [np.concatenate(g) for g in merged]


def polygon_mask(polygons: list[list[float | None]], height: int, width: int) -> np.ndarray:
    """Pixels whose centre lies in any polygon by the even-odd rule.

    A polygon is ``x1, y1, x2, y2, ...`` in the drawn frame; points that lack a coordinate are
    left out, and polygons of fewer than three points have no inside.
    """
    y, x = np.indices((height, width))
    px, py = (x + 0.5) * DRAWN_WIDTH / width, (y + 0.5) * DRAWN_HEIGHT / height
    mask = np.zeros((height, width), bool)
    for flat in polygons:
        points = [p for p in zip(flat[::2], flat[1::2]) if None not in p]
        if len(points) < 3:
            continue
        inside = np.zeros_like(mask)
        for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
            if y1 != y2:
                inside ^= ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
        mask |= inside
    return mask


def segment_players(frames: DataFrame) -> DataFrame:
    """Players of each annotated frame, their mask, and how well it covers the drawn polygons.

    Unreadable frames are left out. ``mask`` packs one bit per pixel.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PLAYERS.split(", ")]
        for batch in batches:
            rows = []
            for (image_id, frame), polygons in zip(_frames(batch), batch.column("polygons").to_pylist()):
                height, width = frame.shape[:2]
                players = find_players(frame)
                mask = np.zeros((height, width), bool)
                for player in players:
                    mask[tuple(player.T)] = True
                truth = polygon_mask([p for p in polygons if p], height, width)
                found, drawn, both = (int(m.sum()) for m in (mask, truth, mask & truth))
                iou, dice = (both / (found + drawn - both), 2 * both / (found + drawn)) if found + drawn else (0.0, 0.0)
                packed = np.packbits(mask).tobytes()
                rows.append((image_id, len(players), found, drawn, both, iou, dice, width, height, packed))
            types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.int32()] * 2 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    polygons = F.transform("annotations", lambda a: a["segmentation"]).alias("polygons")
    return frames.filter(readable()).select("image_id", "width", "height", "pixels", polygons).mapInArrow(segment, PLAYERS)
