"""Frames: image files, pixel filters against plain loops, and players against drawn polygons."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest

from kavir.operators import frames as fr
from kavir.plans import frames
from kavir.sources.images import read_images

SCHEMA = "image_id long, width int, height int, pixels array<int>"


def _bitmap(width: int, height: int, pixels: list[int]) -> bytes:
    """A colour bitmap file: rows from the bottom, padded to four bytes, blue first."""
    rows = [pixels[i: i + 3 * width] for i in range(0, len(pixels), 3 * width)]
    data = b"".join(bytes(v for x in range(0, 3 * width, 3) for v in r[x: x + 3][::-1]).ljust(-(-3 * width // 4) * 4, b"\0") for r in rows[::-1])
    return struct.pack("<2sIHHIIiiHHIIiiII", b"BM", 54 + len(data), 0, 0, 54, 40, width, height, 1, 24, 0, len(data), 0, 0, 0, 0) + data


def test_image_files_and_annotations(spark, tmp_path):
    rng = random.Random(1)
    stored = {i: (w, h, [rng.randrange(256) for _ in range(3 * w * h)]) for i, w, h in [(1, 5, 3), (2, 4, 4), (30, 1, 1)]}
    for i, frame in stored.items():
        (tmp_path / f"{i}.bmp").write_bytes(_bitmap(*frame))
    (tmp_path / "4.bmp").write_bytes(_bitmap(*stored[1])[:40])
    (tmp_path / "5.png").write_bytes(b"")
    notes = spark.createDataFrame(
        [(9, 1, "player", [1.0, None]), (3, 1, "referee", [2.0]), (5, 77, "player", [])],
        "annotation_id long, image_id long, category string, segmentation array<double>",
    )
    got = {r.image_id: r for r in frames.load_annotated_frames(spark, str(tmp_path), notes).collect()}
    assert {i: (r.width, r.height, r.pixels) for i, r in got.items()} == stored
    assert [tuple(a) for a in got[1].annotations] == [(3, "referee", [2.0]), (9, "player", [1.0, None])]
    assert got[2].annotations == []
    assert read_images(spark, str(tmp_path)).count() == 3


def test_pixel_features_match_plain_loops(spark):
    width, height, rng = 7, 5, random.Random(2)
    pixels = [rng.randrange(256) for _ in range(3 * width * height)]
    rows = [(1, width, height, pixels), (2, width, height, pixels[:-1]), (3, 1, 1, [1, None, 3]), (4, 1, 1, [1, 2, 300]), (5, None, 1, None)]
    got = fr.pixel_features(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == width * height and {r.image_id for r in got} == {1}

    def grey(y, x):
        i = 3 * (min(max(y, 0), height - 1) * width + min(max(x, 0), width - 1))
        return 0.299 * pixels[i] + 0.587 * pixels[i + 1] + 0.114 * pixels[i + 2]

    def response(kernel, y, x):
        half = len(kernel) // 2
        return sum(k * grey(y + j - half, x + i - half) for j, line in enumerate(kernel) for i, k in enumerate(line))

    for r in got:
        i = 3 * (r.y * width + r.x)
        assert [r.red, r.green, r.blue] == pixels[i: i + 3]
        ring = [grey(r.y + dy, r.x + dx) >= grey(r.y, r.x) for dy, dx in fr.RING]
        changes = sum(a != b for a, b in zip(ring, ring[1:] + ring[:1]))
        assert r.local_pattern == (sum(ring) if changes <= 2 else 9)
        across, down = (response(k, r.y, r.x) for k in ([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]], [[-1, -2, -1], [0, 0, 0], [1, 2, 1]]))
        assert r.sobel == pytest.approx(math.hypot(across, down))
        assert r.laplacian == pytest.approx(response([[0, 1, 0], [1, -4, 1], [0, 1, 0]], r.y, r.x))
        assert r.gabor == pytest.approx([response(k.tolist(), r.y, r.x) for k in fr.gabor_kernels()])
    assert np.allclose(fr.filtered(np.full((6, 6), 90.0), fr.gabor_kernels()), 0)


def test_players_match_the_polygons(spark, sf001):
    rows = frames.player_segmentation(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    drawn = [r for r in rows if r.truth_pixels]
    assert len(drawn) > 50 and sum(r.dice for r in drawn) / len(drawn) >= 0.7
    for r in rows:
        union = r.predicted_pixels + r.truth_pixels - r.intersection
        assert r.iou == pytest.approx(r.intersection / union if union else 0)


def test_uneven_ground_and_odd_frames(spark):
    """A made-up frame: noisy ground, a blue and a red player, a ball; then one colour only."""
    rng = np.random.default_rng(4)
    field = rng.integers(-12, 13, (60, 100, 3)) + [60, 130, 60]
    field[10:20, 10:17] = [200, 30, 40]
    field[30:40, 60:67] = [30, 40, 190]
    field[50:52, 50:52] = 255
    box = [[60 * 19.2, 30 * 18.0, 67 * 19.2, 30 * 18.0, 67 * 19.2, 40 * 18.0, 60 * 19.2, 40 * 18.0], [1.0, 2.0, None, 3.0, 5.0], None]
    plain = [7] * 3 * 12
    data = [(1, 100, 60, field.ravel().tolist(), [(1, "p", b) for b in box]), (2, 4, 3, plain, []), (3, 4, 3, plain[1:], [])]
    df = spark.createDataFrame(data, SCHEMA + ", annotations array<struct<annotation_id:long,category:string,segmentation:array<double>>>")
    got = {r.image_id: r for r in fr.segment_players(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1].players, got[1].predicted_pixels, got[1].truth_pixels, got[1].intersection) == (2, 140, 70, 70)
    assert (got[2].players, got[2].iou, got[2].dice) == (0, 0.0, 0.0)
    assert np.unpackbits(np.frombuffer(got[1].mask, np.uint8)).sum() == 140
